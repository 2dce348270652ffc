"""Fuzzy matching within edit distance two, with exact results and no all-pairs comparison.

Two matching strings yield the same pattern when the edited positions are replaced with wildcards.
Each string therefore generates its patterns, and strings that share a pattern are linked to the
smallest node among them. Few positions need a wildcard: the first edit can be assumed to be where
the two strings first differ, and the second where they last differ. These are branch points, where
a string diverges from another in its scope when read forwards or backwards. A substring common to
all strings, such as a company name before a branch number, has no branch points and adds no cost.

The work per string is thus bounded by its length, regardless of how many other strings there are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimpost.operators.joins import lookup_join
from claimpost.session import get_shuffle_partitions
from claimpost.sources.workspace import materialize

MAX_EDIT_DISTANCE = 2

# Scopes with at most this many strings are compared pairwise.
SMALL_SCOPE_THRESHOLD = 16


def build_fuzzy_match_edges(
    texts: DataFrame,
    max_edits: Column | int = MAX_EDIT_DISTANCE,
    small_scope_threshold: int = SMALL_SCOPE_THRESHOLD,
) -> DataFrame:
    """Build edges whose connected components are exactly the transitive fuzzy-match clusters.

    ``texts`` has one row per ``scope`` and ``text``, with a bigint ``node``. Two strings in the same
    scope match if their edit distance is within the ``max_edits`` of both, which is at most two.
    Edges run from ``left`` to ``right`` and may include duplicates and self-loops.
    """
    texts = texts.select(
        "scope", "text", "node", F.lit(max_edits).alias("edits")
    ).where("edits > 0")
    scope_counts = texts.groupBy("scope").count().where(F.col("count") > 1)
    texts = materialize(lookup_join(texts, scope_counts, ["scope"], "inner"))
    is_small = F.col("count") <= small_scope_threshold
    return _match_pairwise(texts.where(is_small)).union(
        _match_by_patterns(texts.where(~is_small))
    )


def _match_pairwise(texts: DataFrame) -> DataFrame:
    candidates = texts.select("scope", F.struct("text", "node", "edits").alias("other"))
    distance = F.levenshtein("text", "other.text", MAX_EDIT_DISTANCE)
    return (
        lookup_join(texts, candidates, ["scope"], "inner")
        .where(F.col("text") > F.col("other.text"))
        .where(distance.between(0, F.least("edits", "other.edits")))
        .select(F.col("node").alias("left"), F.col("other.node").alias("right"))
    )


def _with_branch_points(texts: DataFrame) -> DataFrame:
    """Add the prefix (``heads``) and suffix (``tails``) lengths at which another string diverges.

    Hashes are compared instead of strings; a collision can only add a harmless extra branch point.
    """
    texts = texts.withColumn("id", F.xxhash64("scope", "text"))
    prefix_length = F.col("size")
    oriented_text = F.col("reading")
    prefixes = (
        _repartition_for_explode(texts)
        .select(
            "*",
            F.posexplode(F.array("text", F.reverse("text"))).alias("side", "reading"),
        )
        .withColumn("size", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .select(
            "id",
            "side",
            "size",
            F.xxhash64("scope", "side", F.left(oriented_text, prefix_length)).alias(
                "so_far"
            ),
            F.xxhash64(F.substring(oriented_text, prefix_length + 1, 1)).alias("next"),
        )
    )
    branch_flags = prefixes.groupBy("so_far").agg(
        (F.min("next") < F.max("next")).alias("is_fork")
    )
    lengths_by_side = [
        F.collect_set(F.when(F.col("side") == side, prefix_length)) for side in (0, 1)
    ]
    branch_points = (
        lookup_join(prefixes, branch_flags.where("is_fork"), ["so_far"], "left_semi")
        .groupBy("id")
        .agg(lengths_by_side[0].alias("heads"), lengths_by_side[1].alias("tails"))
    )
    return texts.join(branch_points, "id")


def _match_by_patterns(texts: DataFrame) -> DataFrame:
    """Link strings that share a pattern, where each wildcard matches zero or one character.

    A pattern is a prefix (``head``) and a suffix (``tail``), separated either by one wildcard or
    by two wildcards around a ``middle``.
    """
    length = F.length("text")
    prefix_length = F.col("head")
    suffix_length = F.col("tail")
    # Insertions into a repeated run leave no suffix branch point, so use the remainder as a suffix.
    remainder_lengths = F.array(
        *(length - prefix_length - masked for masked in range(MAX_EDIT_DISTANCE + 1))
    )
    gap = length - prefix_length - suffix_length
    middles = [
        F.when(
            gap >= skip_left + skip_right,
            F.substring(
                "text", prefix_length + skip_left + 1, gap - skip_left - skip_right
            ),
        )
        for skip_left in (0, 1)
        for skip_right in (0, 1)
    ]
    one_wildcard = F.array_repeat(F.lit(None).cast("string"), (gap <= 1).cast("int"))
    two_wildcards = F.when(
        F.col("edits") >= MAX_EDIT_DISTANCE, F.array_compact(F.array(*middles))
    )
    patterns = (
        _repartition_for_explode(_with_branch_points(texts))
        .withColumn("head", F.explode("heads"))
        .withColumn("tail", F.explode(F.array_union("tails", remainder_lengths)))
        .where((suffix_length >= 0) & (gap >= 0))
        .withColumn(
            "middle",
            F.explode(
                F.array_union(one_wildcard, two_wildcards.otherwise(one_wildcard))
            ),
        )
        .withColumns(
            {
                "head": F.left("text", prefix_length),
                "tail": F.right("text", suffix_length),
            }
        )
    )
    # Strings sharing a pattern differ in at most two characters, so the alphabet bounds the window.
    pattern_cols = ["scope", "head", "middle", "tail"]
    min_node = F.min("node").over(
        Window.partitionBy(F.xxhash64(*pattern_cols), *pattern_cols)
    )
    return patterns.select(F.col("node").alias("left"), min_node.alias("right"))


def _repartition_for_explode(texts: DataFrame) -> DataFrame:
    """Repartition before ``explode``, since Spark ignores its fan-out when sizing tasks."""
    return texts.repartition(get_shuffle_partitions(texts.sparkSession), "id")

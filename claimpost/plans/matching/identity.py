"""Entity resolution for insured names across policies and external claim systems.

A *party* is a name on a policy. Two parties resolve to the same insured if

* their names are an exact or fuzzy match, and they share a policy, a claim number or a vehicle;
* one is a policy's most frequent name and the other extends it, e.g. with ``Trust`` or a
  co-insured; or
* their names are equal and so rare that a coincidental match is unlikely. That probability is
  estimated from the data, as in the frequency-based record linkage of Fellegi and Sunter (1969).

Matching favors precision over recall: sending a letter to the wrong person is worse than keeping
two histories for one insured.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_vin
from claimpost.functions.names import normalize_name_loose, normalize_name_first_last
from claimpost.operators.components import build_star_edges, with_component
from claimpost.operators.joins import lookup_join, semi_join
from claimpost.operators.similarity import MAX_EDIT_DISTANCE, build_fuzzy_match_edges
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import materialize, materialize_and_count

log = logging.getLogger(__name__)

# Normalized placeholders entered for a missing name; "A N" is the normalized form of "N/A".
PLACEHOLDER_NAMES = ("", "UNKNOWN", "NONE", "TBD", "A N")

# Allow one edit per this many characters; a looser threshold risks matching different names.
CHARACTERS_PER_TYPO = 4

# Minimum match probability required to link two parties on name alone.
MIN_PROBABILITY = 0.95


def extract_name_mentions(claims: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return every claim and extract row with its party ID as ``node``.

    ``node`` and the normalized names, ``text`` and ``spoken``, are null if the name is missing or
    a placeholder.
    """

    def select_mentions(df: DataFrame, source: str, id_column: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            F.col(id_column).alias("record_id"),
            "insured_name",
            _prefixed_key("policy", F.col("policy_number")).alias("policy"),
            _prefixed_key("claim", F.col("claim_number")).alias("number"),
        )

    mentions = select_mentions(claims, "claims", "claim_id").union(
        select_mentions(extracts, "claim_extracts", "extract_row_id")
    )
    normalized = mentions.withColumn("text", normalize_name_loose("insured_name"))
    is_valid_name = ~F.col("text").isin(*PLACEHOLDER_NAMES)
    party_scope = F.coalesce("policy", "number", F.concat("source", "record_id"))
    return normalized.withColumns(
        {
            "text": F.when(is_valid_name, F.col("text")),
            "spoken": F.when(is_valid_name, normalize_name_first_last("insured_name")),
            "node": F.when(is_valid_name, F.xxhash64(party_scope, "text")),
        }
    )


def build_shared_key_edges(mentions: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build edges between parties with similar names that share a policy, claim number or VIN."""
    blocking_keys = F.explode(F.array("policy", "number")).alias("scope")
    key_mentions = mentions.select(blocking_keys, "text", "spoken", "node")
    vins = vehicles.select(
        F.col("claim_id").alias("record_id"),
        _prefixed_key("vin", normalize_vin("vin")).alias("scope"),
    )
    vin_mentions = lookup_join(
        vins, mentions.where(F.col("source") == "claims"), ["record_id"], "inner"
    )
    all_mentions = key_mentions.union(
        vin_mentions.select(*key_mentions.columns)
    ).dropna(subset="node")
    blocks = all_mentions.groupBy("scope").agg(
        (F.min("node") < F.max("node")).alias("shared")
    )
    name_variants = F.explode(F.array("text", "spoken")).alias("text")
    shared_mentions = semi_join(all_mentions, blocks.where("shared"), ["scope"])
    candidates = materialize(
        shared_mentions.select("scope", name_variants, "node").distinct()
    )
    names = candidates.groupBy("scope", "text").agg(F.min("node").alias("node"))
    max_edits = F.least(
        F.floor(F.length("text") / CHARACTERS_PER_TYPO), F.lit(MAX_EDIT_DISTANCE)
    )
    return build_star_edges(candidates, ["scope", "text"]).union(
        build_fuzzy_match_edges(names, max_edits)
    )


def build_extended_name_edges(parties: DataFrame) -> DataFrame:
    """Link each policy's most frequent name to names on that policy containing all its tokens."""
    sort_key = F.struct("mentions", -F.length("text"), "text")
    primary_party = F.max_by(F.struct("text", "node"), sort_key).alias("main")
    tokens = F.split("text", " ")
    primary_tokens = F.split("main.text", " ")
    return (
        lookup_join(
            parties, parties.groupBy("policy").agg(primary_party), ["policy"], "inner"
        )
        .where(
            (F.size(primary_tokens) > 1)
            & (F.size(F.array_except(primary_tokens, tokens)) == 0)
        )
        .select(F.col("node").alias("left"), F.col("main.node").alias("right"))
    )


def estimate_same_holder_probabilities(
    parties: DataFrame, party_count: int
) -> DataFrame:
    """Estimate the ``probability`` that a name on multiple policies belongs to a single insured.

    The chance of a coincidental match is derived from token frequencies. It uses at most two
    tokens at the name's geometric mean frequency, since additional tokens (``LLC``, a middle name)
    are not independent. The share of insureds with multiple policies is estimated from how much
    more often names repeat than expected by chance.
    """
    name_counts = parties.groupBy("text").agg(F.count("*").alias("holders"))
    tokens = name_counts.withColumn("word", F.explode(F.split("text", " ")))
    token_frequencies = tokens.groupBy("word").agg(
        (F.sum("holders") / party_count).alias("share")
    )
    name_frequency = F.exp(F.avg(F.log("share")) * F.least(F.count("*"), F.lit(2)))
    name_stats = materialize(
        lookup_join(tokens, token_frequencies, ["word"])
        .groupBy("text", "holders")
        .agg((1 - F.exp(-party_count * name_frequency)).alias("chance"))
    )

    is_repeated = F.col("holders") > 1
    collision_prob = F.col("chance")
    excess_rate = F.try_divide(
        F.avg(is_repeated.cast("int")) - F.avg(collision_prob),
        1 - F.avg(collision_prob),
    )
    (multi_policy_rate,) = name_stats.agg(F.greatest(excess_rate, F.lit(0.0))).first()
    log.info(
        "an estimated %.2f%% of insureds hold several policies", 100 * multi_policy_rate
    )
    match_prob = F.try_divide(
        F.lit(multi_policy_rate),
        multi_policy_rate + (1 - multi_policy_rate) * collision_prob,
    )
    return name_stats.where(is_repeated).select("text", match_prob.alias("probability"))


def build_rare_name_edges(parties: DataFrame, party_count: int) -> DataFrame:
    """Build edges across policies between parties whose name is too rare to match by chance."""
    probabilities = estimate_same_holder_probabilities(parties, party_count)
    rare_names = probabilities.where(F.col("probability") >= MIN_PROBABILITY)
    return build_star_edges(semi_join(parties, rare_names, ["text"]), ["text"])


def resolve_identities(
    claims: DataFrame, vehicles: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Assign every claim and extract row an ``insured_id``, standard name and policy count."""
    mentions = materialize(extract_name_mentions(claims, extracts))
    parties, party_count = materialize_and_count(
        mentions.groupBy("policy", "text", "node")
        .agg(F.count("*").alias("mentions"))
        .dropna()
    )
    edges = (
        build_shared_key_edges(mentions, vehicles)
        .union(build_extended_name_edges(parties))
        .union(build_rare_name_edges(parties, party_count))
    )
    resolved = with_component(mentions, "node", edges, "insured_id")
    resolved = materialize(resolved.drop("number", "text", "spoken", "node"))

    spelling_counts = resolved.groupBy("insured_id", "insured_name").count()
    standard_names = spelling_counts.groupBy("insured_id").agg(
        F.max_by("insured_name", F.struct("count", "insured_name")).alias(
            "standard_name"
        )
    )
    policy_counts = resolved.groupBy("insured_id").agg(
        F.count_distinct("policy").alias("policy_count")
    )
    return lookup_join(
        resolved.drop("policy"),
        standard_names.join(policy_counts, "insured_id"),
        ["insured_id"],
    )


def insured_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve claims and external records to insureds, so each insured has one letter history."""
    return resolve_identities(
        *read_tables(spark, data_dir, "claims", "vehicles", "claim_extracts")
    )


def _prefixed_key(prefix: str, key: Column) -> Column:
    """Return ``prefix:KEY`` using the key's uppercased alphanumerics, or null if it has none."""
    normalized_key = F.regexp_replace(F.upper(key), r"[^\p{L}\p{N}]", "")
    return F.concat(F.lit(f"{prefix}:"), F.nullif(normalized_key, F.lit("")))

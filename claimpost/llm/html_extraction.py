"""Main-text extraction for web pages, using per-host consensus on the content path.

Scoring a page in isolation is unreliable: its article may be shorter than its comments or teasers.
However, a site puts all its articles in the same place. Each page therefore scores its containers
and votes for the tag/class path of the best one, Spark aggregates the votes by host, and a second
pass extracts each page's text using its host's consensus paths.

Support is computed over the pages that contain a path, so each of a host's templates gets its own
consensus path. A page that matches several uses the rarest, which is most specific to its template.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimpost.llm.corpus import text_or_empty
from claimpost.llm.html_content import Page
from claimpost.operators.joins import broadcast_if_small, lookup_join
from claimpost.sources.workspace import materialize

# Minimum vote share (among pages containing the path) and vote count for a consensus path.
MIN_SUPPORT = 0.5
MIN_VOTES = 2
# Minimum share of a host's votes; bounds paths per host. Rarer templates use per-page scoring.
MIN_HOST_SHARE = 0.01

# Each path is at most 200 characters, which bounds the broadcast size.
_MAX_BROADCAST_PATHS = 200_000


def extract_main_text(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text``, ``content_path`` (where the text was found) and
    ``by_consensus`` (whether a consensus path was used). Character references are decoded,
    whitespace is collapsed, and blocks are joined with a single space in document order.

    Null or empty HTML yields empty text and a null path. A page falls back to its own best-scoring
    container (the first on ties) if its URL is null or has no host, or no consensus path matches.
    Duplicate rows each vote and are all returned. Pages are never truncated by length or depth,
    extra columns are ignored, and empty input yields empty output.
    """
    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    consensus_paths = materialize(find_consensus_paths(pages, min_support, min_votes))
    path_count = consensus_paths.agg(F.sum(F.size("paths"))).first()[0] or 0
    pages_with_paths = lookup_join(
        pages.withColumn("host", extract_host(F.col("url"))),
        broadcast_if_small(consensus_paths, path_count, _MAX_BROADCAST_PATHS),
        ["host"],
    )
    extracted = _extract_page_text(F.col("html"), F.col("paths")).alias("found")
    return pages_with_paths.select("page_id", "url", extracted).select(
        "page_id", "url", "found.*"
    )


def find_consensus_paths(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by ascending page count, then path."""
    host_pages = pages.select(
        extract_host(F.col("url")).alias("host"), text_or_empty("html").alias("html")
    )
    page_votes = host_pages.where(F.isnotnull("host")).select(
        "host", _vote_for_path(F.col("html")).alias("cast")
    )
    candidates = page_votes.select(
        "host", "cast.best", F.explode_outer("cast.paths").alias("path")
    )
    path_stats = candidates.groupBy("host", "path").agg(
        F.count_if(F.col("path") == F.col("best")).alias("votes"),
        F.count("*").alias("pages"),
    )
    votes = F.col("votes")
    support = F.col("votes") / F.col("pages")
    path_stats = materialize(path_stats.where(votes > 0))
    host_totals = path_stats.groupBy("host").agg(F.sum(votes).alias("turnout"))
    supported_paths = path_stats.where((votes >= min_votes) & (support >= min_support))
    paths_with_totals = lookup_join(supported_paths, host_totals, ["host"], "inner")
    sorted_paths = F.array_sort(F.collect_list(F.struct("pages", "path")))
    frequent_paths = paths_with_totals.where(votes >= MIN_HOST_SHARE * F.col("turnout"))
    return frequent_paths.groupBy("host").agg(sorted_paths["path"].alias("paths"))


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname without ``www.``, or null if it is missing or too long."""
    prefix = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?"
    pattern = prefix + r"([^/?#:\s]{1,255})(?![^/?#:\s])"
    return F.nullif(
        F.regexp_extract(F.lower(url.cast("string")), pattern, 1), F.lit("")
    )


def _vote_for_path(markup: Column) -> Column:
    fields = {"best": pa.string(), "paths": pa.list_(pa.string())}

    @F.arrow_udf("best string, paths array<string>")
    def vote_udf(markups: pa.Array) -> pa.Array:
        pages = (Page(html.as_py()) for html in markups)
        votes = [
            (page.best and page.path_of(page.best), list(page.paths)) for page in pages
        ]
        return pa.array(votes, pa.struct(fields))

    return vote_udf(markup)


def _extract_page_text(markup: Column, paths: Column) -> Column:
    fields = {
        "text": pa.string(),
        "content_path": pa.string(),
        "by_consensus": pa.bool_(),
    }

    @F.arrow_udf("text string, content_path string, by_consensus boolean")
    def extract_text_udf(markups: pa.Array, consensus_paths: pa.Array) -> pa.Array:
        pairs = zip(markups, consensus_paths)
        results = [
            Page(html.as_py()).main_text(host_paths.as_py() or ())
            for html, host_paths in pairs
        ]
        return pa.array(results, pa.struct(fields))

    return extract_text_udf(markup, paths)

"""Resolve adjuster-entered claim numbers and letter types to claim IDs and canonical types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key_or_null, matches_code
from claimpost.operators.joins import lookup_join
from claimpost.sources.tables import read_tables

ACKNOWLEDGMENT = "acknowledgment"
DENIAL = "denial"
LETTER_TYPES = (ACKNOWLEDGMENT, DENIAL)

OK = "ok"
UNKNOWN_TYPE = "unknown_type"
UNKNOWN_CLAIM = "unknown_claim"


def claim_number_key() -> Column:
    """Return the normalized claim number as the join key ``number_key``."""
    return normalize_key_or_null("claim_number").alias("number_key")


def resolve_letter_type() -> Column:
    """Return a request's canonical letter type, or null if it is unrecognized."""
    return F.coalesce(
        *(
            F.when(matches_code("letter_type", letter_type.upper()), letter_type)
            for letter_type in LETTER_TYPES
        )
    )


def is_email_request() -> Column:
    """Return whether a request is for email delivery. All other requests are downloads."""
    return F.coalesce(matches_code("delivery", "EMAIL"), F.lit(False))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Redeliveries are exact copies, so any row can be kept."""
    return requests.dropDuplicates(["request_id"])


def build_claim_index(claims: DataFrame) -> DataFrame:
    """Map each ``number_key`` to its ``claim_id``, using the latest if a number was reused."""
    return claims.groupBy(claim_number_key()).agg(F.max("claim_id").alias("claim_id"))


def route(requests: DataFrame, claim_index: DataFrame) -> DataFrame:
    """Resolve ``letter_type`` and add ``number_key``, ``claim_id`` and ``status``."""
    normalized = requests.withColumns(
        {"number_key": claim_number_key(), "letter_type": resolve_letter_type()}
    )
    status = (
        F.when(F.col("letter_type").isNull(), UNKNOWN_TYPE)
        .when(F.col("claim_id").isNull(), UNKNOWN_CLAIM)
        .otherwise(OK)
    )
    return lookup_join(normalized, claim_index, ["number_key"]).withColumn(
        "status", status
    )


def routed_requests(requests: DataFrame, claims: DataFrame) -> DataFrame:
    """Deduplicate requests and route them against the claims."""
    return route(deduplicate_requests(requests), build_claim_index(claims))


def get_accepted_requests(
    requests: DataFrame, claims: DataFrame, *letter_types: str
) -> DataFrame:
    """Return distinct requests with a known claim and one of ``letter_types`` (default: all)."""
    filtered_requests = requests.where(
        resolve_letter_type().isin(*(letter_types or LETTER_TYPES))
    )
    return routed_requests(filtered_requests, claims).where(
        F.col("claim_id").isNotNull()
    )


def with_denied_flag(
    df: DataFrame, requests: DataFrame, claims: DataFrame
) -> DataFrame:
    """Add a ``denied`` flag to claim-level rows, true if a denial letter was requested."""
    denials = (
        get_accepted_requests(requests, claims, DENIAL).select("claim_id").distinct()
    )
    flagged = df.join(denials.withColumn("denied", F.lit(True)), "claim_id", "left")
    return flagged.fillna({"denied": False})


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's resolved claim, letter type and routing status.

    One row per distinct request. Its ``status`` is ``unknown_type``, ``unknown_claim`` or ``ok``,
    checked in that order.
    """
    routed = routed_requests(*read_tables(spark, data_dir, "letter_requests", "claims"))
    return routed.select(
        "request_id", "claim_number", "letter_type", "claim_id", "status"
    )

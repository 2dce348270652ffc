"""Detect potentially misdirected emails by comparing the recipient addresses used on a policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimpost.functions.keys import normalize_key
from claimpost.operators.joins import lookup_join
from claimpost.plans.letters.outbox import has_email_address
from claimpost.plans.letters.routing import get_accepted_requests, is_email_request
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import materialize


def validate_recipients(
    requests: DataFrame, claims: DataFrame, accepted: DataFrame | None = None
) -> DataFrame:
    """Return each valid email request with its ``support``, ``usual_address`` and ``verdict``.

    ``support`` counts the policy's distinct claims that use the address, so repeats do not add to it.

    Pass ``accepted`` to reuse already routed requests; ``claims`` then only needs to cover those.
    """
    is_email = is_email_request() & has_email_address()
    if accepted is None:
        emails = get_accepted_requests(requests.where(is_email), claims)
    else:
        emails = accepted.where(is_email)
    emails = emails.select(
        "request_id", "claim_id", normalize_key("recipient").alias("address")
    )
    policies = claims.select(
        "claim_id", normalize_key("policy_number").alias("policy_number")
    )
    emails = materialize(lookup_join(emails, policies, ["claim_id"], "inner"))

    support = F.col("support")
    address_keys = ["policy_number", "address"]
    address_counts = (
        emails.where(F.col("policy_number") != "")
        .groupBy(*address_keys)
        .agg(F.count_distinct("claim_id").alias("support"))
    )
    # The first and last addresses with the highest support differ if and only if there is a tie.
    policy_stats = address_counts.groupBy("policy_number").agg(
        F.count("*").alias("addresses"),
        F.max(support).alias("most"),
        F.min_by("address", F.struct(-support, "address")).alias("usual_address"),
        F.max_by("address", F.struct(support, "address")).alias("last_leader"),
    )
    verdict = (
        F.when(F.col("addresses") == 1, "only")
        .when(support < F.col("most"), "unusual")
        .when(F.col("usual_address") != F.col("last_leader"), "tied")
        .otherwise("usual")
    )
    verdicts = lookup_join(
        address_counts, policy_stats, ["policy_number"], "inner"
    ).withColumn("verdict", verdict)
    return lookup_join(emails, verdicts, address_keys).select(
        "request_id",
        "claim_id",
        *address_keys,
        support,
        "usual_address",
        F.coalesce("verdict", F.lit("no_policy")).alias("verdict"),
    )


def misdirected_email_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each email's recipient against the most common address for its policy.

    The ``verdict`` is ``usual``, ``unusual``, ``tied`` (with another address), ``only`` (the policy
    has a single address) or ``no_policy``.
    """
    return validate_recipients(
        *read_tables(spark, data_dir, "letter_requests", "claims")
    )

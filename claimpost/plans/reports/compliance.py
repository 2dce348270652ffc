"""Reports on denials by state for regulatory review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.functions.times import month_start
from claimpost.operators.joins import lookup_join
from claimpost.operators.ranking import with_count_rank
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.datasets import build_letter_data
from claimpost.plans.letters.rendering import (
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import (
    DENIAL,
    get_accepted_requests,
    with_denied_flag,
)
from claimpost.sources.tables import read_table
from claimpost.sources.workspace import materialize, materialize_and_count

REVIEWS_PER_STATE = 50


def compute_denial_rates(book: Book, requests: DataFrame) -> DataFrame:
    """Compute the claim count and denial request rate per state and loss month."""
    return (
        with_denied_flag(book.claim_states(), requests, book.claims)
        .groupBy("state", month_start(F.col("loss_date")).alias("loss_month"))
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if("denied").alias("denied_count"),
        )
        .withColumn("denial_rate", F.col("denied_count") / F.col("claim_count"))
    )


def catalog_wordings(book: Book) -> DataFrame:
    """Return each state's distinct coverage descriptions with usage counts, share and rank."""
    wording_counts = materialize(
        build_letter_data(book)
        .groupBy("state", "coverage_description")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("claim_id").alias("claim_count"),
        )
    )
    share = (F.col("row_count") / F.col("group_total")).alias("share")
    ranked = with_count_rank(wording_counts, ["state"], "row_count", "state_rank")
    return ranked.select(*wording_counts.columns, share, "state_rank")


def sample_by_state(claims: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` claims per state and add the state's claim count as ``population``.

    Taking the lowest seeded hashes gives a uniform sample that is independent of row order. Each
    task shuffles only its local top candidates.
    """
    claims = materialize(claims.select("claim_id", "state"))
    window = Window.partitionBy("state").orderBy(
        F.xxhash64("claim_id", F.lit(seed)), "claim_id"
    )
    sampled = claims.withColumn("place", F.row_number().over(window)).where(
        F.col("place") <= size
    )
    state_counts = claims.groupBy("state").agg(F.count("*").alias("population"))
    return lookup_join(sampled.drop("place"), state_counts, ["state"], null_safe=True)


def denial_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denial request rates for comparison across states and loss months."""
    return compute_denial_rates(
        Book.read(spark, data_dir), read_table(spark, data_dir, "letter_requests")
    )


def wording_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coverage descriptions in use, so each needs approval only once."""
    return catalog_wordings(Book.read(spark, data_dir))


def letter_review_sample(
    spark: SparkSession, data_dir: str, *, size: int = REVIEWS_PER_STATE, seed: int = 0
) -> DataFrame:
    """Return a random sample of denial letters, stratified by state, for manual review.

    The sample is deterministic for the same inputs and ``seed``.
    """
    book = Book.read(spark, data_dir)
    denials = get_accepted_requests(
        read_table(spark, data_dir, "letter_requests"), book.claims, DENIAL
    )
    denied_book = book.only(
        *materialize_and_count(denials.select("claim_id").distinct())
    )
    sampled, sample_count = materialize_and_count(
        sample_by_state(denied_book.claim_states(), size, seed)
    )
    templates = read_templates(spark, data_dir)
    contexts = build_claim_contexts(book.only(sampled, sample_count), templates)
    letters = with_letters(
        sampled.withColumn("letter_type", F.lit(DENIAL)), contexts, templates
    )
    return letters.select(*sampled.columns, "body")

"""What each request would have got if letters were written from the outside systems' extracts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimpost.functions.times import parse_iso_date
from claimpost.operators.joins import lookup_join, semi_join
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.rendering import (
    Template,
    build_claim_contexts,
    read_templates,
    with_letters,
)
from claimpost.plans.letters.routing import (
    UNKNOWN_TYPE,
    claim_number_key,
    routed_requests,
)
from claimpost.plans.sync.runs import validate_runs
from claimpost.schemas import CLAIM_DETAILS
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import read_tables
from claimpost.sources.workspace import make_unique_path, materialize

SERVED = "served"


def match_snapshots(
    routed: DataFrame, judged: DataFrame, extracts: DataFrame
) -> DataFrame:
    """Each routed request's ``outcome``, and the run and extract row that serve it, if any.

    A number's loaded runs are gathered in a list, which has at most one entry for each run.
    """
    in_order = Window.partitionBy("source_name").orderBy("started_at", "run_id")
    periods = judged.where(F.col("outcome") == "loaded").select(
        "run_id", "started_at", F.lead("started_at").over(in_order).alias("until")
    )
    rows = extracts.groupBy(claim_number_key(), "run_id").agg(
        F.max("extract_row_id").alias("row_id")
    )
    runs = F.collect_list(F.struct("started_at", "run_id", "row_id", "until")).alias(
        "runs"
    )
    holdings = (
        lookup_join(rows, periods, ["run_id"], "inner").groupBy("number_key").agg(runs)
    )

    then = F.col("requested_at")
    in_service = F.filter(
        "runs",
        lambda run: (run.started_at <= then)
        & (run.until.isNull() | (then < run.until)),
    )
    outcome = (
        F.when(F.isnull("letter_type"), UNKNOWN_TYPE)
        .when(F.isnotnull("serving"), SERVED)
        .when(F.array_max("runs.started_at") > then, "not_yet_synced")
        .when(F.isnotnull("runs"), "dropped")
        .otherwise("never_synced")
    )
    return (
        lookup_join(routed, holdings, ["number_key"])
        .withColumn(
            "serving", F.when(F.isnotnull("letter_type"), F.array_max(in_service))
        )
        .select(
            "request_id",
            "letter_type",
            "claim_id",
            outcome.alias("outcome"),
            "serving.run_id",
            F.col("serving.row_id").alias("extract_row_id"),
        )
    )


def render_letters_from_extracts(
    served: DataFrame, extracts: DataFrame, book: Book, templates: Sequence[Template]
) -> DataFrame:
    """Add the letter that each request's extract row makes, with the vehicles of its own claim.

    While the letters are rendered, each such row stands in for a claim.
    """
    stand_in = {"claim_id": "own_claim_id", "extract_row_id": "claim_id"}
    used = served.select("extract_row_id", "claim_id").distinct()
    row_id = F.col("extract_row_id").alias("claim_id")
    claims = semi_join(extracts, used, ["extract_row_id"]).select(
        row_id, *CLAIM_DETAILS
    )
    vehicles = lookup_join(book.vehicles, used, ["claim_id"], "inner").withColumn(
        "claim_id", row_id
    )
    claims = claims.withColumn("loss_date", parse_iso_date(F.col("loss_date")))
    files = build_claim_contexts(
        replace(book, claims=claims, vehicles=vehicles), templates
    )
    requests = served.toDF(*(stand_in.get(name, name) for name in served.columns))
    return with_letters(requests, files, templates).toDF(
        *served.columns, "subject", "body"
    )


def sync_to_letter_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Answer each request from the snapshots of its moment, to show what the syncs would miss.

    A request is ``served`` with its letter, or else its claim was ``not_yet_synced``, had been
    ``dropped`` again or was ``never_synced``, unless it has an ``unknown_type``. The two kinds are
    stored as ``letters`` and ``unanswered``.
    """
    out_dir = out_dir or make_unique_path(spark, "letter-replay")
    book = Book.read(spark, data_dir)
    runs, extracts, requests = read_tables(
        spark, data_dir, "sync_runs", "claim_extracts", "letter_requests"
    )
    routed = routed_requests(requests, book.claims)
    decided = materialize(
        match_snapshots(routed, validate_runs(runs, extracts), extracts)
    )
    is_served = F.col("outcome") == SERVED
    templates = read_templates(spark, data_dir)
    letters = render_letters_from_extracts(
        decided.where(is_served), extracts, book, templates
    )
    return overwrite_table(letters, f"{out_dir}/letters").unionByName(
        overwrite_table(decided.where(~is_served), f"{out_dir}/unanswered"),
        allowMissingColumns=True,
    )

"""Test that a prepared book yields the same letters with no coverage shuffle or full claim scan."""

import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimpost.cli import main
from claimpost.plans.letters import prepared
from claimpost.plans.letters.book import Book
from claimpost.plans.letters.datasets import (
    denial_dataset,
    build_letter_data,
    look_up_claims,
)
from claimpost.plans.letters.prepared import PreparedSource, prepare_book
from tests.support import (
    as_multiset,
    get_executed_plan,
    file_bytes_read,
    make_df,
    write_tables,
)

NUM_CLAIMS = 300_000


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    """Prepare a single-policy book where a third of VINs are placeholders and a sixth are null."""
    data_dir = tmp_path_factory.mktemp("fleet")
    ids_df = spark.range(NUM_CLAIMS)
    vin = "CASE WHEN id % 3 = 0 THEN 'tbd' WHEN id % 6 > 1 THEN left(md5(string(id)), 17) END vin"
    amounts = [f"id AS {name}" for name in ("limit1", "limit2", "limit3", "deductible")]
    policy = "'Fleet' policy_number"
    name = "sha(string(id)) insured_name"
    columns = {
        "claims": [
            "id claim_id",
            "'c' || id claim_number",
            policy,
            "date(NULL) loss_date",
            name,
        ],
        "vehicles": [
            "id claim_id",
            vin,
            "2020 model_year",
            "'Alpha' make",
            "hex(id) model",
        ],
        "coverages": [policy, vin, "'BI' coverage_type", *amounts, "'TX' state"],
    }
    for table, exprs in columns.items():
        ids_df.selectExpr(*exprs).write.parquet(f"{data_dir}/{table}.parquet")
    return prepare_book(spark, str(data_dir), f"{data_dir}/book")


def test_coverage_is_not_shuffled_and_partitions_are_balanced(spark, fleet, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = build_letter_data(Book.read(spark, fleet)).withColumn(
        "task", F.spark_partition_id()
    )
    counts_df = df.groupBy("task").agg(
        F.count("*").alias("rows"), F.count("state").alias("covered")
    )
    plan_lines = get_executed_plan(counts_df).splitlines()
    scan_index = next(
        n
        for n, line in enumerate(plan_lines)
        if re.search(r"state#.*Bucketed: true", line)
    )
    join_indent = min(line.index("Join") for line in plan_lines if "Join" in line)
    coverage_side = [
        line for line in plan_lines[:scan_index] if ":" not in line[:join_indent]
    ]
    join_index = next(n for n, line in enumerate(coverage_side) if "Join" in line)
    assert not any(
        "Exchange" in line or "Aggregate" in line for line in coverage_side[join_index:]
    )

    counts = counts_df.collect()
    assert (
        len(counts) == 4 and max(task.rows for task in counts) < 1.05 * NUM_CLAIMS / 4
    )
    assert sum(task.covered for task in counts) == NUM_CLAIMS * 5 / 6


@pytest.mark.parametrize(("count", "share"), [(10, 0.15), (25, 0.4)])
def test_small_lookup_reads_fewer_bytes_from_prepared_book(
    spark, fleet, counted_reads, count, share
):
    claim_numbers_df = make_df(
        spark, [(f"C{n * 9_973} ",) for n in range(count)], "claim_number string"
    )

    def measure_lookup(source):
        bytes_before = file_bytes_read(spark)
        rows = as_multiset(look_up_claims(Book.read(spark, source), claim_numbers_df))
        return rows, file_bytes_read(spark) - bytes_before

    (actual, prepared_bytes), (expected, baseline_bytes) = measure_lookup(
        fleet
    ), measure_lookup(fleet.location)
    assert actual == expected and actual.total() == count
    assert prepared_bytes < share * baseline_bytes


def test_lookup_falls_back_to_join_above_key_limit(spark, fleet, monkeypatch):
    monkeypatch.setattr(prepared, "MAX_LISTED_KEYS", 2)
    claim_numbers_df = make_df(
        spark, [("c1",), ("c2",), ("c4",), ("c5",), (None,)], "claim_number string"
    )
    result_df = look_up_claims(Book.read(spark, fleet), claim_numbers_df).select(
        "claim_id", "bi_per_person"
    )
    assert as_multiset(result_df) == as_multiset([(1, None), (2, 2), (4, 4), (5, 5)])


def test_jobs_use_latest_complete_book_version(spark, tmp_path, out_dir):
    templates = [("denial", "s", "{insured_name}", "")]
    write_inputs = partial(write_tables, tmp_path, letter_templates=templates)
    location_args = ["--source", write_inputs(), "--destination"]
    with pytest.raises(FileNotFoundError, match="no book"):
        denial_dataset(spark, PreparedSource.of(write_inputs(), out_dir))
    assert denial_dataset(spark, prepare_book(spark, write_inputs(), out_dir)).isEmpty()

    write_inputs(claims=[(1, "C1", "P", None, "Ada")])
    assert main(["prepare", *location_args, out_dir]) == 0
    write_inputs(claims=[(1, "C1", "P", None, "Not prepared yet")])
    Path(out_dir, "edition-9999-that-broke-off").mkdir()
    letters_dir = tmp_path / "letters"
    assert (
        main(
            [
                "letters",
                *location_args,
                str(letters_dir),
                "--prepared",
                out_dir,
                "denial",
                "c1",
            ]
        )
        == 0
    )
    assert [file.read_text() for file in letters_dir.rglob("*.txt")] == ["s\n\nAda"]

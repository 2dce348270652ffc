"""Tests for the acknowledgment and denial datasets against hand-computed values and text."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from claimpost.plans.letters.book import Book
from claimpost.plans.letters.datasets import (
    acknowledgment_dataset,
    denial_dataset,
    build_letter_data,
)
from claimpost.plans.letters.on_demand import render_for_claim_numbers
from claimpost.plans.letters.rendering import Template, render_all_letters
from claimpost.schemas import AMOUNT_COLUMNS, SchemaError
from claimpost.sources.tables import MappedSource, TableMapping, read_table
from tests.support import as_multiset, get_executed_plan, write_tables

LOSS_DATE = date(2024, 2, 29)
CLAIMS = [
    (1, "all of California", "P1", LOSS_DATE, "Ada {loss_date}"),
    (2, "Texas", "P2", LOSS_DATE, "Bo"),
    (3, "repeated vehicle", "P3", LOSS_DATE, "Cy"),
    (4, "no vehicle", "P1", LOSS_DATE, "Ada"),
    (5, "two vehicles", "P2", LOSS_DATE, "Bo"),
    (6, "conflicting rows", "P6", LOSS_DATE, "Di"),
    (7, "zero deductible", "P7", LOSS_DATE, "Ed"),
    (8, "null VIN", "P8", LOSS_DATE, "Flo"),
    (9, "null policy", None, None, None),
    (10, "other code", "P10", LOSS_DATE, "Gil"),
    (11, "dirty keys", "p11 ", LOSS_DATE, "Hal"),
]
VEHICLES = [
    (1, "V1", 2020, "Alpha", "Sedan"),
    (2, "V2", 2019, "Beta", "Truck"),
    (3, "V3", 2018, None, "Coupe"),
    (3, "V3", 2018, None, "Coupe"),
    (5, "V2", 2019, "Beta", "Truck"),
    (5, "V5", 2002, "Beta", "Van"),
    (6, "V6", 2017, "Gamma", "Wagon"),
    (7, "V7", None, "Gamma", "Sedan"),
    (8, None, 2016, "Alpha", None),
    (9, "V9", 2015, "Beta", "Sedan"),
    (10, "V10", 2014, "Gamma", "Coupe"),
    (11, "vß", 2013, "Alpha", "Truck"),
]
COVERAGES = [
    ("P1", "V1", "BI", 15000, 30000, 999999, 9999, "CA"),
    ("P1", "V1", "PD", 999999, 999999, 5000, 9999, "CA"),
    ("P1", "V1", "COMP", None, None, None, 250, "CA"),
    ("P1", "V1", "COLL", None, None, None, 500, "CA"),
    ("P2", "V2", "BI", 30000, 60000, None, None, "TX"),
    ("P2", "V2", "PD", None, None, 25000, None, "TX"),
    ("P2", "V2", "COMP", None, None, None, 100, "TX"),
    ("P2", "V2", "COLL", None, None, None, 1000, "TX"),
    ("P3", "V3", "BI", 25000, 50000, None, None, "NY"),
    ("P3", "V3", "PD", None, None, 10000, None, None),
    ("P3", "V3", "COLL", None, None, None, 750, "NY"),
    ("P6", "V6", "BI", 100000, 200000, None, None, "CA"),
    ("P6", "V6", "BI", 50000, 300000, None, None, "TX"),
    ("P7", "V7", "COLL", None, None, None, 0, "CA"),
    ("P8", None, "BI", 1000, 2000, None, None, "CA"),
    (None, "V9", "BI", 1000, 2000, None, None, "CA"),
    ("P10", "V10", "UM", 1000, 2000, 3000, 100, "TX"),
    ("P11", "VSS ", "bi ", 10000, 20000, None, None, "tx "),
]
TEXAS_WORDING = "Liability coverage of $30000/60000, property damage $25000, collision deductible $1000"
NO_COVERAGE_WORDING = "Coverage limits: BI /, PD "


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("letters")
    return write_tables(folder, claims=CLAIMS, vehicles=VEHICLES, coverages=COVERAGES)


@pytest.fixture(scope="module")
def book(spark, data_dir):
    return Book.read(spark, data_dir)


def cast_coverage_amounts(spark, book, data_type, folder):
    cast_df = book.coverages.withColumns(
        {name: F.col(name).cast(data_type) for name in AMOUNT_COLUMNS}
    )
    cast_df.write.parquet(f"{folder}/coverages.parquet")
    return replace(book, coverages=read_table(spark, folder, "coverages"))


def test_acknowledgment_amounts(spark, data_dir):
    df = acknowledgment_dataset(spark, data_dir).drop("insured_name", "loss_date")
    null_amounts = [None] * 5
    assert as_multiset(df) == as_multiset(
        [
            (
                "all of California",
                "P1",
                "2020 Alpha Sedan",
                15000,
                30000,
                5000,
                250,
                500,
            ),
            ("Texas", "P2", "2019 Beta Truck", 30000, 60000, 25000, 100, 1000),
            ("repeated vehicle", "P3", "2018  Coupe", 25000, 50000, 10000, None, 750),
            ("repeated vehicle", "P3", "2018  Coupe", 25000, 50000, 10000, None, 750),
            ("no vehicle", "P1", "  ", *null_amounts),
            ("two vehicles", "P2", "2019 Beta Truck", 30000, 60000, 25000, 100, 1000),
            ("two vehicles", "P2", "2002 Beta Van", *null_amounts),
            (
                "conflicting rows",
                "P6",
                "2017 Gamma Wagon",
                100000,
                300000,
                None,
                None,
                None,
            ),
            ("zero deductible", "P7", " Gamma Sedan", None, None, None, None, 0),
            ("null VIN", "P8", "2016 Alpha ", *null_amounts),
            ("null policy", None, "2015 Beta Sedan", *null_amounts),
            ("other code", "P10", "2014 Gamma Coupe", *null_amounts),
            ("dirty keys", "p11 ", "2013 Alpha Truck", 10000, 20000, None, None, None),
        ]
    )


def test_denial_wording(spark, data_dir):
    rows = denial_dataset(spark, data_dir).collect()
    assert {row.denial_reason for row in rows} == {
        "Denial due to policy terms and coverage limitations."
    }
    assert as_multiset(
        (row.claim_number, row.coverage_description) for row in rows
    ) == as_multiset(
        [
            (
                "all of California",
                "Bodily injury liability of $15000 per person / $30000 per accident, property"
                " damage liability of $5000, comprehensive deductible $250, collision deductible"
                " $500",
            ),
            ("Texas", TEXAS_WORDING),
            ("repeated vehicle", "Coverage limits: BI 25000/50000, PD 10000"),
            ("repeated vehicle", "Coverage limits: BI 25000/50000, PD 10000"),
            ("no vehicle", NO_COVERAGE_WORDING),
            ("two vehicles", TEXAS_WORDING),
            ("two vehicles", NO_COVERAGE_WORDING),
            (
                "conflicting rows",
                "Liability coverage of $100000/300000, property damage $",
            ),
            (
                "zero deductible",
                "Bodily injury liability of $ per person / $ per accident, property damage"
                " liability of $, collision deductible $0",
            ),
            ("null VIN", NO_COVERAGE_WORDING),
            ("null policy", NO_COVERAGE_WORDING),
            ("other code", "Liability coverage of $/, property damage $"),
            ("dirty keys", "Liability coverage of $10000/20000, property damage $"),
        ]
    )


def test_decimal_amount_formatting_preserves_scale(spark, book, out_dir):
    df = build_letter_data(
        cast_coverage_amounts(spark, book, "decimal(12, 2)", out_dir)
    )
    description = df.where("claim_id = 3").first().coverage_description
    assert description == "Coverage limits: BI 25000.00/50000.00, PD 10000.00"


@pytest.mark.parametrize("kind", ["double", "string"])
def test_rejects_inexact_amount_types(spark, book, out_dir, kind):
    with pytest.raises(SchemaError, match=f"coverages.limit1 .* not {kind}"):
        cast_coverage_amounts(spark, book, kind, out_dir)


def test_schema_error_reports_missing_column(spark, book, out_dir):
    book.vehicles.drop("make").write.parquet(f"{out_dir}/vehicles.parquet")
    with pytest.raises(SchemaError, match="vehicles lacks .* make"):
        read_table(spark, out_dir, "vehicles")


def test_case_sensitive_join_does_not_match_dirty_keys(book):
    covered_df = build_letter_data(replace(book, case_sensitive=True)).where(
        "is_covered"
    )
    assert {row.claim_id for row in covered_df.collect()} == {1, 2, 3, 5, 6, 7, 10}


def test_duplicate_coverage_rows_do_not_affect_output(book):
    duplicated_book = replace(
        book, coverages=book.coverages.union(book.coverages).repartition(3)
    )
    assert as_multiset(build_letter_data(duplicated_book)) == as_multiset(
        build_letter_data(book)
    )


@pytest.mark.parametrize("row_count", [4, 10**9], ids=["broadcast", "shuffled"])
def test_book_subset_matches_filtered_full_output(book, row_count):
    claim_filter = F.col("claim_id").isin(4, 5, 9, 11)
    subset = book.only(book.claims.where(claim_filter), row_count)
    assert as_multiset(build_letter_data(subset)) == as_multiset(
        build_letter_data(book).where(claim_filter)
    )


def test_letters_list_sorted_vehicles_and_insert_values_literally(book):
    subject = "{insured_name}|{loss_date}|{signature}"
    template = Template("note", subject, "{vehicle_lines}", "<{vehicle}>")
    letters = {
        row.claim_id: row for row in render_all_letters(book, [template]).collect()
    }
    assert letters[1].subject == "Ada {loss_date}|2024-02-29|{signature}"
    assert letters[9].subject == "||{signature}"
    assert letters[3].body == "<2018  Coupe>\n<2018  Coupe>"
    assert letters[4].body == "<  >"
    assert letters[5].body == "<2002 Beta Van>\n<2019 Beta Truck>"


def test_renders_no_letters_without_templates(book):
    assert render_all_letters(book, []).isEmpty()


def test_acknowledgment_plan_prunes_state_column_and_avoids_slow_operators(
    spark, data_dir
):
    plan = get_executed_plan(acknowledgment_dataset(spark, data_dir))
    for unwanted in ("state#", "SortAggregate", "Python", "NestedLoop", "Cartesian"):
        assert unwanted not in plan


def test_scans_each_table_once_without_skew(spark, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(denial_dataset(spark, data_dir))
    assert plan.count("FileScan") == 3 and plan.count("Exchange") <= 5


def test_on_demand_letters_match_full_render(book):
    templates = [
        Template(
            "denial", "{claim_number}", "{vehicle_lines}", "{coverage_description}"
        )
    ]
    expected = {
        row.claim_id: (row.subject, row.body)
        for row in render_all_letters(book, templates).collect()
    }
    claim_numbers = ["TWO VEHICLES ", "Texas", "Texas", " Texas", "T%", "", None]
    responses = (
        render_for_claim_numbers(book, templates, "Denial ", claim_numbers)
        .orderBy("position")
        .collect()
    )
    assert [row.claim_number for row in responses] == claim_numbers
    assert [row.status for row in responses] == ["ok"] * 3 + ["unknown_claim"] * 4
    assert [row[-2:] for row in responses] == [
        expected[5],
        expected[2],
        expected[2],
        *[(None, None)] * 4,
    ]

    (unknown_type_row,) = render_for_claim_numbers(
        book, templates, "settlement", ["Texas"]
    ).collect()
    assert unknown_type_row == (
        "settlement",
        1,
        "Texas",
        None,
        2,
        "unknown_type",
        None,
        None,
    )


def test_mapped_source_produces_same_letters(spark, book, data_dir, tmp_path):
    folder = write_tables(tmp_path, vehicles=VEHICLES, coverages=COVERAGES)
    renamed_df = book.claims.toDF(
        "Loss.Id", "policy_number", "claim_number", "LOSS_DATE", "Who"
    )
    renamed_df.withColumn("insured_name", F.lit("unused")).write.parquet(
        f"{folder}/Loss.parquet"
    )
    column_mapping = {"claim_id": "Loss.Id", "insured_name": "who"}
    column_mapping |= {"claim_number": "policy_number", "policy_number": "claim_number"}

    def build_denials(table, **overrides):
        source = MappedSource(
            folder, {"claims": TableMapping(table, column_mapping | overrides)}
        )
        return denial_dataset(spark, source)

    assert as_multiset(build_denials("Loss")) == as_multiset(
        denial_dataset(spark, data_dir)
    )
    with pytest.raises(SchemaError, match="Loss lacks the column.* When"):
        build_denials("Loss", loss_date="When")
    with pytest.raises(SchemaError, match="table Gain"):
        build_denials("Gain")

"""Test the CLI as a scheduler would invoke it."""

from pathlib import Path

import pytest

from claimpost.cli import DESTINATION_VARIABLE, SOURCE_VARIABLE, main
from claimpost.jobs import JOBS
from claimpost.sources.parquet_table import ParquetTable
from claimpost.statements import get_statement
from tests.support import (
    assert_matches_sql,
    as_multiset,
    make_df,
    run_statement,
    write_tables,
)


@pytest.fixture(autouse=True)
def environment(spark, monkeypatch, awkward_dir, out_dir):
    monkeypatch.setenv(SOURCE_VARIABLE, awkward_dir)
    monkeypatch.setenv(DESTINATION_VARIABLE, out_dir)


def test_sync_loads_both_tables_and_fails_on_empty_source(
    spark, awkward_dir, out_dir, tmp_path, caplog
):
    assert main(["sync"]) == 0
    for line in (
        "claim_snapshot: started",
        "of 4 columns",
        "denial_snapshot: finished",
    ):
        assert line in caplog.text

    assert main(["sync", "--source", write_tables(tmp_path / "empty")]) == 1
    assert main(["sync", "denial_snapshot", "--source", str(tmp_path / "missing")]) == 1
    for table in ("claim_snapshot", "denial_snapshot"):
        snapshot_df = ParquetTable(spark, f"{out_dir}/{table}").read()
        assert_matches_sql(snapshot_df, awkward_dir, get_statement(f"{table}_sync"))


def test_resume_extracts_from_source_when_nothing_is_staged(spark, out_dir, tmp_path):
    assert main(["sync", "trial", "--resume"]) == 1
    stage_dir = str(tmp_path / "stage")
    assert (
        main(["sync", "trial", "--resume", "--stage-dir", stage_dir, "--into", "trial"])
        == 0
    )
    assert ParquetTable(spark, f"{out_dir}/trial").count() == 100


def test_load_binds_parameters_and_supports_query_pushdown(spark, out_dir, tmp_path):
    sql_file = tmp_path / "extract.sql"
    sql_file.write_text("SELECT insured_name FROM {claims} WHERE claim_id = :id")
    assert main(["load", "names", str(sql_file), "--param", "id", "1"]) == 0

    # An in-memory database inside the test's own JVM.
    url = "jdbc:derby:memory:cli;create=true"
    make_df(spark, [("Bo",)], "NAME string").write.jdbc(url, "people")
    sql_file.write_text("SELECT name FROM people WHERE name NOT LIKE @other;")
    options = [
        "--source",
        url,
        "--in-database",
        "--append",
        "--param",
        "other",
        "O'Vine",
    ]
    assert main(["load", "names", str(sql_file), *options]) == 0
    assert as_multiset(ParquetTable(spark, f"{out_dir}/names").read()) == as_multiset(
        [("Ada Quill",), ("Bo",)]
    )


def test_letters_are_written_as_files(awkward_dir, out_dir, tmp_path, capsys):
    (mapping := tmp_path / "names.json").write_text('{"claims": {"table": "claims"}}')
    assert (
        main(["letters", "denial", "clm-1", "CLM-1", "none", "--mapping", str(mapping)])
        == 0
    )
    assert capsys.readouterr().out == "clm-1\tok\nCLM-1\tok\nnone\tunknown_claim\n"
    letters = run_statement(awkward_dir, "render_letters")
    (letter,) = (
        row for row in letters if (row["claim_id"], row["letter_type"]) == (1, "denial")
    )
    files = {path.name: path.read_bytes().decode() for path in Path(out_dir).iterdir()}
    assert files == {"denial_CLM-1_1.txt": f"{letter['subject']}\n\n{letter['body']}"}


def test_run_writes_job_output(spark, awkward_dir, out_dir):
    assert main(["run", "coverage_pivot"]) == 0
    output_df = ParquetTable(spark, f"{out_dir}/coverage_pivot").read()
    assert_matches_sql(output_df, awkward_dir, get_statement("coverage_pivot"))


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    output_lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [words[0] for words in output_lines if len(words) > 1] == list(JOBS)

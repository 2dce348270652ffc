"""Command-line interface for scheduled and manual runs."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from claimpost.jobs import JOBS, JOBS_BY_SUBJECT
from claimpost.plans.changes.purge import purge_deleted_claims
from claimpost.plans.letters.archive import letter_archive
from claimpost.plans.letters.on_demand import generate_letters_on_demand
from claimpost.plans.letters.prepared import PreparedSource, prepare_book
from claimpost.plans.letters.routing import OK
from claimpost.plans.sync.extracts import query_extract
from claimpost.plans.sync.loading import append_by_position, full_refresh
from claimpost.plans.sync.snapshots import SCHEDULED_SYNCS, TRIAL_SYNC
from claimpost.session import build_session
from claimpost.sources.catalog import PublishedTable
from claimpost.sources.jdbc import Database
from claimpost.sources.parquet_table import overwrite_table
from claimpost.sources.tables import Location, MappedSource, is_folder, open_target

log = logging.getLogger(__name__)

SOURCE_VARIABLE = "CLAIMPOST_SOURCE"
DESTINATION_VARIABLE = "CLAIMPOST_DESTINATION"

_SYNCS = {
    "all": SCHEDULED_SYNCS,
    **{sync.table: [sync] for sync in SCHEDULED_SYNCS},
    "trial": [TRIAL_SYNC],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    arguments = _build_parser().parse_args(argv)
    _configure_logging(arguments.log_file)
    try:
        arguments.command(arguments)
    except Exception:
        log.exception("the run failed")
        return 1
    return 0


def _source(arguments: argparse.Namespace) -> Location:
    source = arguments.source
    if arguments.mapping:
        source = MappedSource.from_file(source, arguments.mapping)
    return (
        PreparedSource.of(source, arguments.prepared) if arguments.prepared else source
    )


def _folder(arguments: argparse.Namespace, output_description: str) -> str:
    if not is_folder(arguments.destination):
        raise ValueError(f"the destination of {output_description} must be a folder")
    return arguments.destination


def _prepare(arguments: argparse.Namespace) -> None:
    path = _folder(arguments, "a prepared book")
    prepare_book(build_session("claimpost prepare"), _source(arguments), path)


def _archive(arguments: argparse.Namespace) -> None:
    out_dir = _folder(arguments, "an archive")
    spark = build_session("claimpost archive")
    letter_archive(spark, _source(arguments), out_dir, before=arguments.before)


def _letters(arguments: argparse.Namespace) -> None:
    out_dir = _folder(arguments, "letters")
    spark = build_session("claimpost letters")
    claim_numbers = arguments.claim_numbers
    results_df = generate_letters_on_demand(
        spark, _source(arguments), arguments.letter_type, claim_numbers, out_dir
    )
    statuses = (
        results_df.orderBy("position")
        .select("claim_number", "status")
        .take(len(claim_numbers))
    )
    for claim_number, status in statuses:
        print(f"{claim_number}\t{status}")
    if rejected_count := sum(status != OK for _, status in statuses):
        log.warning(
            "%d of %d entries got no letter", rejected_count, len(claim_numbers)
        )


def _purge(arguments: argparse.Namespace) -> None:
    spark = build_session("claimpost purge")
    report_df = purge_deleted_claims(
        spark, arguments.tables, f"{arguments.work_dir}/stage"
    )
    overwrite_table(report_df, f"{arguments.work_dir}/account")


def _sync(arguments: argparse.Namespace) -> None:
    if arguments.resume and not arguments.stage_dir:
        raise ValueError("--resume needs the --stage-dir of the run that stopped")
    syncs = _SYNCS[arguments.snapshot]
    if arguments.into and len(syncs) > 1:
        raise ValueError("--into needs a single snapshot")
    spark = build_session(f"claimpost sync {arguments.snapshot}")
    for sync in syncs:
        replace(sync, table=arguments.into or sync.table).run(
            spark,
            _source(arguments),
            arguments.destination,
            arguments.stage_dir,
            resume=arguments.resume,
        )


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session(f"claimpost load {arguments.table}")
    sql = arguments.sql_file.read_text(encoding="utf-8")
    parameters = dict(arguments.param)
    if arguments.in_database:
        source = Database(
            spark,
            arguments.source,
            max_connections=arguments.connections,
            work_schema=arguments.work_schema,
            read_only=arguments.read_only,
        )
        extract_context = source.snapshot(sql, parameters)
    else:
        query_df = query_extract(
            spark, _source(arguments), sql=sql, parameters=parameters
        )
        extract_context = nullcontext(query_df)
    with extract_context as extract_df:
        target = open_target(
            spark, arguments.destination, arguments.table, extract_df.schema
        )
        (append_by_position if arguments.append else full_refresh)(extract_df, target)


def _roll_back(arguments: argparse.Namespace) -> None:
    table = PublishedTable(build_session("claimpost roll-back"), arguments.table)
    table.roll_back()
    log.info("%s serves its earlier %d rows again", table, table.count())


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    out_dir = _folder(arguments, "a job")
    spark = build_session(f"claimpost {arguments.job}")
    log.info("%s: started", arguments.job)
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, _source(arguments), out_dir=out_dir)
    else:
        result_df = overwrite_table(
            job(spark, _source(arguments)), f"{out_dir}/{arguments.job}"
        )
    if arguments.show:
        result_df.show(arguments.show, truncate=60)
    log.info("%s: finished", arguments.job)


def _list(_arguments: argparse.Namespace) -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(f"{subject}:")
        for job in jobs:
            print(f"  {job.__name__:<32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    # Connection strings contain passwords, so prefer environment variables to command-line flags.
    location_parser = argparse.ArgumentParser(add_help=False)
    for option, env_var in (
        ("source", SOURCE_VARIABLE),
        ("destination", DESTINATION_VARIABLE),
    ):
        location_parser.add_argument(
            f"--{option}",
            default=os.environ.get(env_var),
            required=not os.environ.get(env_var),
            help=f"a folder, a JDBC URL or catalog:DATABASE (default: ${env_var})",
        )
    location_parser.add_argument(
        "--mapping",
        type=Path,
        help="a JSON file with the source's own table and column names",
    )
    location_parser.add_argument(
        "--prepared", metavar="FOLDER", help="use the book prepared there"
    )

    parser = argparse.ArgumentParser(prog="claimpost")
    parser.add_argument(
        "--log-file", type=Path, help="also append the log to this file"
    )
    subparsers = parser.add_subparsers(required=True)

    letters = subparsers.add_parser(
        "letters", parents=[location_parser], help="write letters as files"
    )
    letters.add_argument("letter_type")
    letters.add_argument("claim_numbers", nargs="+", metavar="claim_number")
    letters.set_defaults(command=_letters)

    prepare = subparsers.add_parser(
        "prepare", parents=[location_parser], help="lay out the book for jobs"
    )
    prepare.set_defaults(command=_prepare)

    archive = subparsers.add_parser(
        "archive", parents=[location_parser], help="archive requested letters"
    )
    archive.add_argument(
        "--before", type=datetime.fromisoformat, help="only earlier requests"
    )
    archive.set_defaults(command=_archive)

    sync = subparsers.add_parser(
        "sync", parents=[location_parser], help="refresh serving tables"
    )
    sync.add_argument("snapshot", nargs="?", choices=_SYNCS, default="all")
    sync.add_argument(
        "--into", metavar="TABLE", help="the table, if it has another name"
    )
    sync.add_argument(
        "--stage-dir", help="a shared folder that keeps extracts until they load"
    )
    sync.add_argument(
        "--resume", action="store_true", help="load a waiting extract, if any"
    )
    sync.set_defaults(command=_sync)

    load = subparsers.add_parser(
        "load", parents=[location_parser], help="refresh a table from a query"
    )
    load.add_argument("table")
    load.add_argument("sql_file", type=Path)
    load.add_argument(
        "--append", action="store_true", help="keep the table's earlier rows"
    )
    load.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    load.add_argument(
        "--in-database", action="store_true", help="let the source run the SQL"
    )
    jdbc_options = load.add_argument_group("with --in-database")
    jdbc_options.add_argument(
        "--connections", type=int, default=Database.max_connections
    )
    jdbc_options.add_argument(
        "--work-schema", help="where the source keeps the result for the fetch"
    )
    jdbc_options.add_argument(
        "--read-only", action="store_true", help="make no table in the source"
    )
    load.set_defaults(command=_load)

    rollback = subparsers.add_parser(
        "roll-back", help="undo the last refresh of a catalog table"
    )
    rollback.add_argument("table", metavar="DATABASE.TABLE")
    rollback.set_defaults(command=_roll_back)

    run = subparsers.add_parser(
        "run", parents=[location_parser], help="run a job and store its output"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--show", type=int, metavar="ROWS", help="print some rows of the result"
    )
    run.set_defaults(command=_run)

    purge = subparsers.add_parser(
        "purge", help="erase deleted claims from stored tables"
    )
    purge.add_argument("tables", help="a JDBC URL or catalog:DATABASE")
    purge.add_argument(
        "work_dir", help="a shared folder for staged rows and the account"
    )
    purge.set_defaults(command=_purge)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _configure_logging(log_file: Path | None) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        log_file.parent.mkdir(parents=True, exist_ok=True)
        handlers.append(logging.FileHandler(log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", handlers=handlers
    )
    logging.getLogger("claimpost").setLevel(logging.INFO)

"""Build, store and check social-security contribution declarations."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from payslate.jobs.backfill import BATCHES_PER_STEP, backfill
from payslate.jobs.database import declare_in_database
from payslate.jobs.declare import MalformedRequestError, declare_batch
from payslate.jobs.export import export_declarations
from payslate.jobs.load import KeyViolationError, load_tables
from payslate.jobs.report_store import ReportStore
from payslate.plans.batches import Batches
from payslate.plans.options import DeclarationOptions
from payslate.queries import find_queries
from payslate.session import build_session
from payslate.sources.jdbc import Database
from payslate.sources.schemas import SchemaError
from payslate.sources.tables import (
    PayrollTables,
    scan_catalog_tables,
    scan_payroll_tables,
)
from payslate.streaming.assignments import CurrentAssignments
from payslate.streaming.leaves import LeaveLines, LeaveWindows
from payslate.streaming.refresh import DeclarationRefresh
from payslate.streaming.requests import RequestQueue
from payslate.streaming.totals import RunControlTotals, SlotTotals

_CORRECTIONS = [
    option.name for option in fields(DeclarationOptions) if option.type is bool
]
_DECLARATION_STREAMS = {"requests": RequestQueue, "refresh": DeclarationRefresh}
_STREAMS = {
    **_DECLARATION_STREAMS,
    "slot-totals": SlotTotals,
    "control-totals": RunControlTotals,
    "leave-lines": LeaveLines,
    "leave-windows": LeaveWindows,
    "assignments": CurrentAssignments,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid input, exit with an error message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (MalformedRequestError, SchemaError, KeyViolationError) as error:
        raise SystemExit(f"payslate: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payslate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    source_args, layout_args, target_args, correction_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    source_args.add_argument(
        "--source",
        required=True,
        help="folder that holds <table>.parquet for each payroll table",
    )
    layout_args.add_argument(
        "--sixteen-tables",
        action="store_true",
        help="the source has the payroll system's own tables",
    )
    table_args = argparse.ArgumentParser(
        add_help=False, parents=[source_args, layout_args]
    )
    table_args.add_argument(
        "--catalog",
        action="store_true",
        help="the source is a database in Spark's catalog",
    )
    target_args.add_argument("--target", required=True, help="folder to write to")
    correction_args.add_argument(
        "--correct",
        nargs="+",
        choices=_CORRECTIONS,
        default=[],
        help="corrections to apply",
    )
    correction_args.add_argument(
        "--month-first",
        dest="day_first",
        action="store_false",
        help="requests write M/d/yyyy",
    )

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    declare_parser = add_command(
        "declare", _declare, table_args, target_args, correction_args
    )
    declare_parser.add_argument("batch", type=int, help="id of the request")
    declare_parser.add_argument(
        "--replace",
        action="store_true",
        help="replace the batch's stored rows instead of appending",
    )

    database_parser = add_command(
        "declare-in-database", _declare_in_database, layout_args, correction_args
    )
    database_parser.add_argument("batch", type=int, help="id of the request")
    database_parser.add_argument(
        "--url", required=True, help="JDBC address of the payroll database"
    )
    database_parser.add_argument(
        "--table", required=True, help="report table to append to"
    )
    database_parser.add_argument(
        "--properties",
        type=Path,
        help="file of key=value lines, such as user and password",
    )

    backfill_parser = add_command(
        "backfill", _backfill, table_args, target_args, correction_args
    )
    backfill_parser.add_argument(
        "--batches-per-step", type=int, default=BATCHES_PER_STEP
    )
    backfill_parser.add_argument("--max-steps", type=int)

    export_parser = add_command(
        "export", _export, table_args, target_args, correction_args
    )
    export_parser.add_argument(
        "batches", type=int, nargs="*", help="ids of the requests; all if none is given"
    )
    export_parser.add_argument("--gzip", action="store_true", help="compress each file")

    add_command("load", _load, table_args, target_args)

    stream_parser = add_command(
        "stream", _run_stream, source_args, target_args, correction_args
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )

    query_parser = add_command("query", _run_query, source_args)
    query_parser.add_argument(
        "name",
        choices=sorted(find_queries()),
        metavar="name",
        help="see the command 'queries'",
    )
    query_parser.add_argument(
        "--target", help="new folder for the whole result as Parquet"
    )

    add_command("queries", _list_queries)
    return parser


def _declare(args: argparse.Namespace) -> None:
    """Declare one request into a report store."""
    declare_batch(
        build_session(),
        args.batch,
        _read_tables(args),
        args.target,
        _build_options(args),
        args.replace,
        args.day_first,
    )


def _declare_in_database(args: argparse.Namespace) -> None:
    """Declare one request from a payroll database into its report table."""
    lines = (
        args.properties.read_text(encoding="utf-8").splitlines()
        if args.properties
        else []
    )
    database = Database(
        args.url, dict(line.split("=", 1) for line in lines if "=" in line)
    )
    declare_in_database(
        build_session(),
        args.batch,
        database,
        args.table,
        _build_options(args),
        args.sixteen_tables,
        args.day_first,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Declare every request that a report store does not hold yet."""
    batches = Batches.of(_read_tables(args), day_first=args.day_first)
    store = ReportStore(build_session(), args.target)
    backfill(
        batches, store, _build_options(args), args.batches_per_step, args.max_steps
    )


def _export(args: argparse.Namespace) -> None:
    """Write declarations as semicolon-separated text."""
    batches = Batches.of(_read_tables(args), args.batches or None, args.day_first)
    export_declarations(batches, args.target, _build_options(args), args.gzip)


def _load(args: argparse.Namespace) -> None:
    """Check and copy the payroll tables, and print the folder of the copy."""
    print(load_tables(build_session(), _read_tables(args), args.target))


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_kwargs = (
        {"options": _build_options(args), "day_first": args.day_first}
        if args.job in _DECLARATION_STREAMS
        else {}
    )
    _STREAMS[args.job](build_session(), args.source, args.target, **job_kwargs).start(
        args.every
    ).awaitTermination()


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query, and store its result or show the first rows."""
    result = find_queries()[args.name](build_session(), args.source)
    if args.target:
        result.write.parquet(args.target)
    else:
        result.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(find_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _read_tables(args: argparse.Namespace) -> PayrollTables:
    scan = scan_catalog_tables if args.catalog else scan_payroll_tables
    return scan(build_session(), args.source, args.sixteen_tables)


def _build_options(args: argparse.Namespace) -> DeclarationOptions:
    return DeclarationOptions(**dict.fromkeys(args.correct, True))

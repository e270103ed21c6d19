"""Ingest deliveries into a curated store and query it."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from oncoloom.catalog import get_named_queries
from oncoloom.jobs.export import publish_deidentified
from oncoloom.jobs.ingest import IngestResult, ingest_directories
from oncoloom.jobs.release import release_directories
from oncoloom.operators.privacy import get_date_shift_secret
from oncoloom.session import build_session
from oncoloom.sources.store import CuratedStore, is_loaded_at


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _run_load_job(job: Callable[..., IngestResult], options: argparse.Namespace) -> int:
    store = CuratedStore(build_session(), options.store)
    result = job(store, options.directories, loose_dates=options.loose_dates)
    for name, table in store.tables.items():
        print(
            f"{name}: {table.read().filter(is_loaded_at(result.load_time)).count()} rows added"
        )
    for name, report_df in result.reports.items():
        print(f"log/{name}: {report_df.count()} rows")
    return 0 if result.succeeded else 1


def _output_results(df: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)
    return 0


def _run_ingest(options: argparse.Namespace) -> int:
    """Load batch directories. Exits with 1 if one is rejected or a file cannot be read."""
    return _run_load_job(ingest_directories, options)


def _run_release(options: argparse.Namespace) -> int:
    """Load batch directories with validation. Exits with 1 if one is rejected or fails a check."""
    return _run_load_job(release_directories, options)


def _run_compact(options: argparse.Namespace) -> int:
    """Compact the small files left in the store by repeated loads."""
    store = CuratedStore(build_session(), options.store)
    for name, n_files in store.compact(options.target_mb << 20).items():
        print(f"{name}: {n_files} files merged")
    return 0


def _run_publish(options: argparse.Namespace) -> int:
    """Publish a copy of the store with dates shifted, notes scrubbed and no patient ids."""
    spark = build_session()
    publish_deidentified(
        CuratedStore(spark, options.store), options.output, get_date_shift_secret(spark)
    )
    return 0


def _run_sql(options: argparse.Namespace) -> int:
    """Run SQL against the samples and variants tables."""
    sql_text = options.text or options.file.read_text(encoding="utf-8")
    store = CuratedStore(build_session(), options.store)
    return _output_results(store.sql(sql_text, dict(options.set)), options)


def _run_query(options: argparse.Namespace) -> int:
    """Run a named query on a store, or on a folder that also holds a landing area snapshot."""
    query = get_named_queries()[options.name]
    _, _, *query_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in query_params}
    arguments = {}
    for name, value in options.set:
        if name not in defaults:
            sys.exit(
                f"{options.name} has no parameter {name}; it has: {', '.join(defaults)}"
            )
        arguments[name] = (
            value if defaults[name] is None else type(defaults[name])(value)
        )
    return _output_results(query(build_session(), options.store, **arguments), options)


def _list_queries(_: argparse.Namespace) -> int:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oncoloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    ingest = add_command("ingest", _run_ingest)
    release = add_command("release", _run_release)
    sql = add_command("sql", _run_sql)
    query = add_command("query", _run_query)
    compact = add_command("compact", _run_compact)
    publish = add_command("publish", _run_publish)
    add_command("list", _list_queries)

    compact.add_argument(
        "--target-mb", type=int, default=128, help="the size of file to aim for"
    )
    publish.add_argument("--output", required=True, help="a new folder for the copy")
    for store_parser in (ingest, release, compact, publish, sql, query):
        store_parser.add_argument(
            "--store", required=True, help="folder of the curated store"
        )
    for load_parser in (ingest, release):
        load_parser.add_argument("directories", nargs="+", metavar="DIRECTORY")
        load_parser.add_argument(
            "--loose-dates",
            action="store_true",
            help="accept two-digit years, times and the like",
        )
    source_group = sql.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "text", nargs="?", help="the SQL; :name marks a parameter"
    )
    source_group.add_argument("--file", type=Path, help="read the SQL from this file")
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the command list"
    )
    for query_parser in (sql, query):
        query_parser.add_argument(
            "--set",
            type=_parse_key_value,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        query_parser.add_argument(
            "--output", help="write all rows as Parquet to this new folder"
        )
        query_parser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    return options.run(options)

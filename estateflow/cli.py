"""Command-line interface: ``python -m estateflow list``, ``run <job> <data_dir>`` and ``expired --store <store>``."""

import argparse
import datetime
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from estateflow.catalog import Job, all_jobs
from estateflow.plans.ingest.journal import RETENTION_DAYS, Journal, LoadTarget
from estateflow.session import build_session
from estateflow.sources.database import Database
from estateflow.sources.feed_tables import FeedTables
from estateflow.sources.sql_tables import SqlStore
from estateflow.sources.stores import ConnectorStore, FileStore, ListingStore
from estateflow.sources.tables import LiveListings

_DATABASE_OPTIONS = ("database", "source_database")
_JOB_OPTIONS = (
    *_DATABASE_OPTIONS,
    *"output_dir table source_table store snapshot_dir run_date lanes batch".split(),
)


def _parse_date_arg(text: str) -> datetime.date:
    return (
        datetime.date.today() if text == "today" else datetime.date.fromisoformat(text)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_location_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output-dir",
        help="where the job keeps its tables; give the same one again to resume",
    )
    parser.add_argument(
        "--store",
        help="a folder of listing files, or a JSON file: the options of each table behind a connector or, with "
        "--store-format jdbc, the settings of a database that has one table per feed unless the option 'table' is set",
    )
    parser.add_argument(
        "--store-format",
        default="parquet",
        help="the store's format (default: %(default)s)",
    )
    parser.add_argument(
        "--store-option",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument("--snapshot-dir", help="where the dated CSV snapshots go")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="estateflow", description="Load and analyse property listings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    expired_parser = subparsers.add_parser(
        "expired",
        parents=[_build_location_parser()],
        help="name the journal's folders that may be removed",
    )
    expired_parser.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION_DAYS,
        help="default: %(default)s",
    )
    run_parser = subparsers.add_parser(
        "run", parents=[_build_location_parser()], help="run one job"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data_dir", help="folder that holds the input tables as <name>.parquet"
    )
    run_parser.add_argument(
        "--listings-from",
        metavar="FOLDER",
        help="read the table 'listings' from this store of files",
    )
    run_parser.add_argument(
        "--database", type=Path, help="JSON file with a JDBC 'url' and its 'properties'"
    )
    run_parser.add_argument(
        "--table", help="the table of that database to read or append to"
    )
    run_parser.add_argument(
        "--source-database",
        type=Path,
        help="like --database, for the one that a copy reads",
    )
    run_parser.add_argument("--source-table", help="the table that a copy reads")
    run_parser.add_argument(
        "--run-date",
        type=_parse_date_arg,
        help="the day to load or to plan: yyyy-mm-dd or 'today'",
    )
    run_parser.add_argument(
        "--lanes", type=int, help="how many lanes the crawler read each feed in"
    )
    run_parser.add_argument(
        "--batch", help="a name for this delivery, under which it is appended once"
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing its head",
    )
    run_parser.add_argument(
        "--format", default="parquet", help="format for --save (default: %(default)s)"
    )
    return parser


def _print_jobs(jobs: dict[str, Job]) -> None:
    width = max(map(len, jobs))
    print(
        "\n".join(
            f"{name:{width}}  {inspect.getdoc(jobs[name]).splitlines()[0]}"
            for name in sorted(jobs)
        )
    )


def _load_database(spark: SparkSession, config_path: Path) -> Database:
    return Database(spark, **json.loads(config_path.read_text(encoding="utf-8")))


def _open_store(spark: SparkSession, args: argparse.Namespace) -> ListingStore:
    if args.store_format == "jdbc":
        database = _load_database(spark, Path(args.store))
        table = dict(args.store_option).get("table")
        return SqlStore(database, table) if table else FeedTables(database)
    if args.store.endswith(".json"):
        return ConnectorStore(
            spark,
            args.store_format,
            json.loads(Path(args.store).read_text(encoding="utf-8")),
        )
    return FileStore(spark, args.store, args.store_format, dict(args.store_option))


def _print_expired(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    target = LoadTarget.in_folder(
        spark,
        args.output_dir,
        None,
        args.store and _open_store(spark, args),
        args.snapshot_dir,
    )
    for folder in Journal(spark, target).expired(retention_days=args.retention_days):
        print(folder)


def _run_job(
    parser: argparse.ArgumentParser, job: Job, args: argparse.Namespace
) -> None:
    options = {
        name: getattr(args, name)
        for name in _JOB_OPTIONS
        if getattr(args, name) is not None
    }
    parameters = inspect.signature(job).parameters
    for name in options.keys() - parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")

    spark = build_session(args.master)
    data_dir = args.data_dir
    options |= {
        name: _load_database(spark, options[name])
        for name in _DATABASE_OPTIONS
        if name in options
    }
    if args.store:
        options["store"] = _open_store(spark, args)
        if not isinstance(options["store"], parameters["store"].annotation):
            parser.error(f"{args.job} cannot work on that kind of store")
    if args.listings_from:
        listings_store = FileStore(
            spark, args.listings_from, args.store_format, dict(args.store_option)
        )
        data_dir = LiveListings(data_dir, listings_store)
    result_df = job(spark, data_dir, **options)
    if args.save:
        result_df.write.save(args.save, args.format, header=True)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    parser, jobs = _build_parser(), all_jobs()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs(jobs)
    elif args.command == "expired":
        _print_expired(args)
    elif args.job in jobs:
        _run_job(parser, jobs[args.job], args)
    else:
        parser.error(f"there is no job {args.job!r}; 'estateflow list' names them all")

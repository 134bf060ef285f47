"""The command line: ``load`` fills the store, and ``link`` matches a compound table to it.

Passwords come from MOLHARBOR_FEED_PASSWORD and MOLHARBOR_DB_PASSWORD, so that they do not show in
the list of running processes.
"""

from __future__ import annotations

import argparse
import json
import os
import sys
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from molharbor.databases import DATABASE_KINDS, Database, open_database
from molharbor.errors import MolharborError
from molharbor.jobs.dispatch import run_load
from molharbor.jobs.loader import Loader
from molharbor.operators.linking import link_compounds
from molharbor.operators.merge import MergePolicy
from molharbor.operators.worklist import FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR
from molharbor.schema import DEFAULT_FORMAT, KEY, FileFormat
from molharbor.session import build_session
from molharbor.sinks.database_store import DatabaseStore
from molharbor.sinks.journal import Journal
from molharbor.sinks.stores import ParquetStore, Store
from molharbor.sinks.table import VersionedTable
from molharbor.sources.feeds import Feed, FileFeed, RemoteFeed
from molharbor.sources.locations import Location


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as one line of JSON, and return the exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except MolharborError as error:
        print(f"molharbor: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result))
    return 0


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> dict:
    loader = Loader(
        _create_feed(spark, args),
        _create_store(spark, args),
        Journal(spark, args.journal),
        MergePolicy(args.policy),
        args.strict,
    )
    option_names = ("year", "month", "day", "start_year", "end_year", "as_of")
    date_options = {name: getattr(args, name) for name in option_names}
    return asdict(run_load(loader, frontfile=not args.backfill, **date_options))


def _run_link_command(spark: SparkSession, args: argparse.Namespace) -> dict:
    columns = [args.id_column, args.inchi_column]
    if args.db_kind:
        compounds_df = _database(spark, args).read(args.compounds, columns[0], columns)
    else:
        compounds_df = spark.read.parquet(args.compounds)
    store_df = _create_store(spark, args).read()
    links_df = link_compounds(
        compounds_df, store_df, *columns, ignore_stereo=not args.exact_only
    )
    return {"links": VersionedTable(spark, args.output).publish(links_df).row_total}


def _create_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    file_format = FileFormat(chem_id=args.id_header)
    if not args.landing:
        return FileFeed(spark, args.feed, file_format)
    password = os.environ.get("MOLHARBOR_FEED_PASSWORD", "")
    source = Location(args.feed, args.feed_user, password)
    return RemoteFeed(source, FileFeed(spark, args.landing, file_format))


def _create_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.db_kind:
        return DatabaseStore(_database(spark, args), args.store, args.db_id_column)
    return ParquetStore(spark, args.store, args.buckets)


def _database(spark: SparkSession, args: argparse.Namespace) -> Database:
    if not args.db_name:
        raise MolharborError("--db-kind needs --db-name.")
    option_names = ("host", "port", "user", "schema")
    options = {name: getattr(args, f"db_{name}") for name in option_names}
    if args.db_user:
        options["password"] = os.environ.get("MOLHARBOR_DB_PASSWORD")
    provided_options = {
        name: value for name, value in options.items() if value is not None
    }
    if args.db_kind == "sqlite" and provided_options:
        raise MolharborError("SQLite takes only --db-name, the path of its file.")
    return open_database(spark, args.db_kind, args.db_name, **provided_options)


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument(
        "--store", required=True, help="a folder, or the name of a table"
    )
    backend = store.add_mutually_exclusive_group()
    backend.add_argument(
        "--buckets", type=int, help="the number of buckets of a store in a folder"
    )
    backend.add_argument(
        "--db-kind",
        choices=sorted(DATABASE_KINDS),
        help="the store is in such a database",
    )
    store.add_argument("--db-name")
    store.add_argument("--db-host")
    store.add_argument("--db-port", type=int)
    store.add_argument("--db-user")
    store.add_argument("--db-schema")
    store.add_argument(
        "--db-id-column", default=KEY, help="the key column of the store's table"
    )

    parser = argparse.ArgumentParser(prog="molharbor", description=__doc__)
    commands = parser.add_subparsers(required=True)

    load = commands.add_parser(
        "load", parents=[store], help="load today's drop and the backlog"
    )
    load.set_defaults(command=_run_load_command)
    load.add_argument(
        "--feed", required=True, help="the feed's root: a folder or an FTP address"
    )
    load.add_argument("--feed-user", default="")
    load.add_argument(
        "--landing", help="copy the selected files here first; needed for FTP"
    )
    load.add_argument(
        "--journal", required=True, help="folder for reports, quarantine and backlog"
    )
    load.add_argument(
        "--id-header", default=DEFAULT_FORMAT.chem_id, help="the ID's column name"
    )
    load.add_argument(
        "--policy", choices=[p.value for p in MergePolicy], default="replace"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    load.add_argument(
        "--as-of", type=date.fromisoformat, help="the date to take for today"
    )
    load.add_argument("--year", type=int, help="load this year instead")
    load.add_argument("--month", type=int, help="only this month of --year")
    load.add_argument("--day", type=int, help="only this day of --month")
    load.add_argument(
        "--backfill", action="store_true", help="load the archive instead"
    )
    load.add_argument("--start-year", type=int, default=FIRST_ARCHIVE_YEAR)
    load.add_argument("--end-year", type=int, default=LAST_ARCHIVE_YEAR)

    link = commands.add_parser(
        "link", parents=[store], help="link compounds to the store"
    )
    link.set_defaults(command=_run_link_command)
    link.add_argument(
        "--compounds", required=True, help="Parquet data, or a table with --db-kind"
    )
    link.add_argument("--id-column", default="compound_id")
    link.add_argument("--inchi-column", default="inchi")
    link.add_argument(
        "--exact-only", action="store_true", help="skip the stereo-free tier"
    )
    link.add_argument("--output", required=True, help="folder of the table of links")
    return parser

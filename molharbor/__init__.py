"""Load patent compounds into a keyed store and link other collections to it, using Spark."""

from molharbor.databases import Database, open_database
from molharbor.jobs.archive import backfill, backfill_in_steps, rebuild
from molharbor.jobs.daily import (
    import_backlog,
    load_all_days,
    load_daily,
    load_due_days,
    replay_schedule,
)
from molharbor.jobs.databases import link_in_database, sync_database
from molharbor.jobs.deliveries import load_deliveries, parse_deliveries
from molharbor.jobs.dispatch import run_load, run_requests
from molharbor.jobs.link_history import update_link_history
from molharbor.jobs.loader import Loader
from molharbor.jobs.recovery import recover
from molharbor.operators.linking import link_compounds
from molharbor.operators.merge import MergePolicy
from molharbor.schema import FileFormat
from molharbor.session import build_session
from molharbor.sinks.database_store import DatabaseStore
from molharbor.sinks.journal import Journal, LoadReport
from molharbor.sinks.stores import ParquetStore
from molharbor.sinks.table import VersionedTable
from molharbor.sources.feeds import FileFeed, RemoteFeed, TableFeed
from molharbor.sources.fetch import fetch_files
from molharbor.sources.locations import Location
from molharbor.streaming.alerts import alert_table, catch_up_alerts, keep_alerts
from molharbor.streaming.ingest import ingest_feed, watch_feed

__all__ = [
    "Database",
    "DatabaseStore",
    "FileFeed",
    "FileFormat",
    "Journal",
    "LoadReport",
    "Loader",
    "Location",
    "MergePolicy",
    "ParquetStore",
    "RemoteFeed",
    "TableFeed",
    "VersionedTable",
    "alert_table",
    "backfill",
    "backfill_in_steps",
    "build_session",
    "catch_up_alerts",
    "fetch_files",
    "import_backlog",
    "ingest_feed",
    "keep_alerts",
    "link_compounds",
    "link_in_database",
    "load_all_days",
    "load_daily",
    "load_deliveries",
    "load_due_days",
    "open_database",
    "parse_deliveries",
    "rebuild",
    "recover",
    "replay_schedule",
    "run_load",
    "run_requests",
    "sync_database",
    "update_link_history",
    "watch_feed",
]

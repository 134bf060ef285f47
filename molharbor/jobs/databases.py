"""Jobs that operate on tables in a relational database."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from molharbor.databases import Database
from molharbor.jobs.daily import load_due_days
from molharbor.jobs.loader import Loader
from molharbor.operators.linking import link_compounds
from molharbor.schema import DEFAULT_FORMAT, KEY, FileFormat
from molharbor.sinks.database_store import DatabaseStore
from molharbor.sinks.journal import Journal, LoadReport
from molharbor.sources.feeds import FileFeed, RemoteFeed
from molharbor.sources.locations import Location
from molharbor.storage import checkpoint


def sync_database(
    source: Location,
    landing: str,
    store: DatabaseStore,
    journal: Journal,
    as_of: date | None = None,
    file_format: FileFormat = DEFAULT_FORMAT,
) -> LoadReport:
    """Sync a database table from the publisher's server. Intended to be scheduled daily.

    Tests the database connection, lists the directories for today and the backlog, copies the
    selected files to ``landing``, and merges them in a single transaction.
    """
    feed = RemoteFeed(source, FileFeed(store.database.spark, landing, file_format))
    return load_due_days(Loader(feed, store, journal), as_of)


def link_in_database(
    database: Database,
    compound_table: str,
    id_column: str,
    inchi_column: str,
    store_table: str = "structures",
    store_id_column: str = KEY,
    ignore_stereo: bool = True,
) -> DataFrame:
    """Link a compound table to a store table, extracting only the ID and InChI columns."""
    with (
        database.copy(
            compound_table, id_column, [id_column, inchi_column]
        ) as compounds,
        database.copy(
            store_table, store_id_column, [store_id_column, "std_inchi"]
        ) as store_df,
    ):
        store_df = store_df.withColumnRenamed(store_id_column, KEY)
        return checkpoint(
            link_compounds(compounds, store_df, id_column, inchi_column, ignore_stereo)
        )

"""Run a streaming job on the available data in a directory and return its output table.

The table and the streaming checkpoint are stored at ``target``. When rerun with the same
``target``, a job processes only the files added to its input table since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.plans import sql
from molharbor.sinks.table import VersionedTable
from molharbor.sources.tables import read_table, stream_table
from molharbor.storage import make_output_path
from molharbor.streaming.alerts import alert_table, keep_alerts
from molharbor.streaming.announcements import announce_new_compounds
from molharbor.streaming.ledger import maintain_ledger
from molharbor.streaming.registrations import link_registrations


def stream_late_day_ledger(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain running row counts per feed date, attributing late rows to their original date."""
    ledger = VersionedTable(spark, target or make_output_path(spark, "ledger"))
    rows = stream_table(spark, data_dir, "daily_rows")
    maintain_ledger(
        rows, lambda: read_table(spark, data_dir, "feed_files"), ledger
    ).awaitTermination()
    return ledger.read()


DELIVERY_LEDGER_SQL = f"""
    WITH delivered AS (
        SELECT *, {sql.parse_feed_date("file_path")} AS feed_date,
               coalesce({sql.to_utc_date("landed_at")} - feed_date, 0) AS delay
        FROM daily_rows LEFT JOIN feed_files USING (file_path) WHERE feed_date IS NOT NULL)
    SELECT feed_date, count(*) AS row_total,
           count(*) FILTER (NOT ({sql.ACCEPTED_PREDICATE})) AS rejected_rows,
           count(*) FILTER (delay > 0) AS late_rows, greatest(max(delay), 0)::INT AS days_late
    FROM delivered GROUP BY feed_date"""


def stream_new_compounds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit one announcement for each incoming compound that is not already in the store."""
    announcements = VersionedTable(
        spark, target or make_output_path(spark, "announcements")
    )
    rows = stream_table(spark, data_dir, "daily_rows")
    structures = read_table(spark, data_dir, "structures")
    announce_new_compounds(rows, structures, announcements).awaitTermination()
    return announcements.read()


# The row chosen for each compound depends on arrival order. This query assumes one micro-batch.
NEW_COMPOUNDS_SQL = f"""
    SELECT chem_id, file_path, line_no, std_inchi
    FROM ({sql.select_first_per_compound("daily_rows", "file_path, line_no", sql.ACCEPTED_PREDICATE)})
    ANTI JOIN structures USING (chem_id)"""


def stream_patent_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain one alert per in-house compound and matching patent-store ID in the feed."""
    alerts = alert_table(spark, target or make_output_path(spark, "alerts"))
    rows = stream_table(spark, data_dir, "daily_rows")
    keep_alerts(
        rows, read_table(spark, data_dir, "house_compounds"), alerts
    ).awaitTermination()
    return alerts.read()


PATENT_ALERTS_SQL = f"""
    SELECT compound_id, chem_id, min(feed_date) AS first_date, max(feed_date) AS last_date,
           count(*) AS mention_total
    FROM (SELECT *, {sql.parse_feed_date("file_path")} AS feed_date FROM daily_rows)
    JOIN (SELECT DISTINCT compound_id, inchi FROM house_compounds) ON inchi = std_inchi
    WHERE inchi <> '' AND compound_id NOTNULL AND chem_id NOTNULL AND feed_date NOTNULL
    GROUP BY compound_id, chem_id"""


def stream_link_registrations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain links for the compounds registered so far, excluding withdrawn ones."""
    links = VersionedTable(
        spark, target or make_output_path(spark, "links"), key="compound_id"
    )
    registrations = stream_table(spark, data_dir, "house_compounds")
    structures = read_table(spark, data_dir, "structures")
    link_registrations(registrations, structures, links).awaitTermination()
    return links.read()


REGISTERED_LINKS_SQL = f"""
    SELECT DISTINCT compound_id, chem_id, match_type FROM ({sql.select_links()})
    WHERE compound_id IS NOT NULL"""

"""Audit reports, previews, history and replay for loads of the decompressed feed into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.jobs.daily import replay_schedule
from molharbor.jobs.loader import Loader
from molharbor.operators import audit, history, worklist
from molharbor.operators.merge import deduplicate_feed_rows
from molharbor.operators.screening import filter_accepted_rows
from molharbor.operators.worklist import FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR
from molharbor.plans import sql
from molharbor.sinks.journal import Journal
from molharbor.sinks.stores import ParquetStore
from molharbor.sinks.table import publish_table
from molharbor.sources.feeds import TableFeed
from molharbor.sources.tables import read_tables, table_path
from molharbor.storage import make_output_path

# Defines `day_winners`: daily rows deduplicated to the first row per feed date and compound.
DAILY_DEDUP_CTE = f"""
    {sql.DAILY_FEED_CTE},
    day_winners AS (
        FROM day_rows QUALIFY row_number() OVER (
            PARTITION BY feed_date, chem_id ORDER BY file_seq, line_no) = 1)"""


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each daily load's files, total and new compound counts, and resulting store size."""
    tables = read_tables(spark, data_dir, "feed_files", "daily_rows", "structures")
    return audit.audit_daily_loads(*tables)


DAILY_REPORTS_SQL = f"""
    WITH {sql.build_daily_batch_cte()},
    added AS (FROM batch ANTI JOIN structures USING (chem_id))
    SELECT feed_date,
           coalesce((SELECT string_agg(file_path, ', ' ORDER BY file_path) FROM day_files
                     WHERE feed_date = d.feed_date), '') AS loaded_files,
           (SELECT count(DISTINCT chem_id) FROM day_rows WHERE feed_date = d.feed_date)
               AS compounds,
           (SELECT count(*) FROM added WHERE feed_date = d.feed_date) AS new_compounds,
           (SELECT count(*) FROM added WHERE feed_date <= d.feed_date)
               + (SELECT count(*) FROM structures) AS final_count
    FROM (SELECT DISTINCT feed_date FROM dated) d"""


def backfill_audit(
    spark: SparkSession,
    data_dir: str,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
) -> DataFrame:
    """Count input, rejected, deduplicated (at each stage) and new rows per archive directory."""
    tables = read_tables(spark, data_dir, "feed_files", "archive_rows", "structures")
    return audit.audit_backfill(*tables, start_year, end_year)


BACKFILL_REPORTS_SQL = f"""
    WITH {sql.ARCHIVE_CTE},
    in_range AS (FROM archived WHERE archive_year BETWEEN 1950 AND 2018),
    seen AS (
        SELECT archive_dir, f.file_path, line_no, if({sql.ACCEPTED_PREDICATE}, chem_id, NULL) AS id
        FROM in_range f LEFT JOIN archive_rows r ON is_data AND r.file_path = f.file_path),
    added AS (
        SELECT min(archive_dir) AS first_dir FROM seen
        WHERE id IS NOT NULL AND id NOT IN (SELECT chem_id FROM structures) GROUP BY id)
    SELECT archive_dir, count(line_no) AS row_total, count(line_no) - count(id) AS rejected_rows,
           count(DISTINCT id || ' ' || file_path) AS file_compounds,
           count(DISTINCT id) AS compounds,
           (SELECT count(*) FROM added WHERE first_dir = archive_dir) AS new_compounds,
           (SELECT count(*) FROM added WHERE first_dir <= archive_dir)
               + (SELECT count(*) FROM structures) AS final_count
    FROM seen GROUP BY archive_dir"""


def load_change_set(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Preview a year's load: inserts, updates and stored values it would overwrite with null."""
    listing, daily_rows, structures = read_tables(
        spark, data_dir, "feed_files", "daily_rows", "structures"
    )
    batch_files = worklist.assign_single_batch(
        worklist.day_files(listing).where(F.year("feed_date") == year)
    )
    return audit.change_set(
        structures, deduplicate_feed_rows(filter_accepted_rows(daily_rows), batch_files)
    )


CHANGE_SET_SQL = f"""
    WITH {sql.build_daily_batch_cte("year(feed_date) = 2019")}
    SELECT b.chem_id,
           CASE WHEN s.chem_id IS NULL THEN 'insert'
                WHEN b.smiles IS DISTINCT FROM s.smiles OR b.std_inchi IS DISTINCT FROM s.std_inchi
                  OR b.std_inchikey IS DISTINCT FROM s.std_inchikey THEN 'update'
                ELSE 'unchanged' END AS change_type,
           s.chem_id IS NOT NULL AND b.std_inchi IS DISTINCT FROM s.std_inchi AS inchi_changed,
           s.smiles NOTNULL AND b.smiles ISNULL OR s.std_inchi NOTNULL AND b.std_inchi ISNULL
               OR s.std_inchikey NOTNULL AND b.std_inchikey ISNULL AS loses_value
    FROM batch b LEFT JOIN structures s ON s.chem_id = b.chem_id"""


def structure_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each structure version from the daily loads to ``target`` with its validity period."""
    listing, daily_rows = read_tables(spark, data_dir, "feed_files", "daily_rows")
    versions = history.build_structure_history(
        filter_accepted_rows(daily_rows), worklist.day_files(listing)
    )
    return publish_table(versions, target, "history")


STRUCTURE_VERSIONS_SQL = f"""
    WITH {DAILY_DEDUP_CTE},
    changes AS (
        SELECT *, to_json([smiles, std_inchi, std_inchikey])::TEXT AS texts FROM day_winners
        QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY chem_id ORDER BY feed_date))
    SELECT chem_id, feed_date AS valid_from,
           (SELECT min(feed_date) FROM changes
            WHERE chem_id = c.chem_id AND feed_date > c.feed_date) AS valid_to,
           smiles, std_inchi, std_inchikey
    FROM changes c"""


def batch_versus_daily_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds whose stored row differs between one batch load and separate daily loads."""
    listing, daily_rows = read_tables(spark, data_dir, "feed_files", "daily_rows")
    return history.order_sensitive_compounds(
        filter_accepted_rows(daily_rows), worklist.day_files(listing)
    )


ORDER_SENSITIVE_COMPOUNDS_SQL = f"""
    WITH {sql.build_daily_batch_cte()},
    daily AS ({sql.select_first_per_compound("day_rows", "feed_date DESC, file_seq, line_no")})
    SELECT chem_id, b.feed_date AS batch_date, d.feed_date AS daily_date,
           b.smiles IS DISTINCT FROM d.smiles AS smiles_differs,
           b.std_inchi IS DISTINCT FROM d.std_inchi AS inchi_differs,
           b.std_inchikey IS DISTINCT FROM d.std_inchikey AS key_differs
    FROM batch b JOIN daily d USING (chem_id)
    WHERE smiles_differs OR inchi_differs OR key_differs"""


def reconcile_store_with_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds that are missing, extra or different compared with a fresh backfill."""
    listing, archive_rows, structures = read_tables(
        spark, data_dir, "feed_files", "archive_rows", "structures"
    )
    backfill_rows = deduplicate_feed_rows(
        filter_accepted_rows(archive_rows), worklist.build_backfill_worklist(listing)
    )
    return audit.reconcile(structures, backfill_rows)


ARCHIVE_DIFFERENCES_SQL = f"""
    WITH {sql.build_archive_batch_cte(1950, 2018)}
    SELECT coalesce(s.chem_id, b.chem_id) AS chem_id,
           CASE WHEN s.chem_id IS NULL THEN 'archive_only' WHEN b.chem_id IS NULL THEN 'store_only'
                ELSE 'different' END AS finding,
           s.std_inchi AS stored_inchi, b.std_inchi AS archive_inchi
    FROM structures s FULL JOIN batch b ON s.chem_id = b.chem_id
    WHERE s.chem_id IS DISTINCT FROM b.chem_id OR s.smiles IS DISTINCT FROM b.smiles
       OR s.std_inchi IS DISTINCT FROM b.std_inchi
       OR s.std_inchikey IS DISTINCT FROM b.std_inchikey"""


def replay_daily_schedule(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Replay every daily run and return the resulting store.

    Late deliveries stay in the backlog until they arrive. The store and its journal are written
    under ``target``.
    """
    target = target or make_output_path(spark, "replay")
    store = ParquetStore(spark, f"{target}/store")
    if not store.table.latest().number:
        store.adopt(table_path(data_dir, "structures"))
    feed = TableFeed(*read_tables(spark, data_dir, "feed_files", "daily_rows"))
    replay_schedule(
        Loader(feed, store, Journal(spark, f"{target}/journal"), strict=strict)
    )
    return store.read("feed_date", "run_date")


_RUN_ORDER = "run_date DESC, feed_date <> run_date, feed_date, file_seq, line_no"

REPLAYED_STORE_SQL = f"""
    WITH {sql.DAILY_FEED_CTE},
    runs AS (
        SELECT feed_date, greatest(feed_date, {sql.to_utc_date("max(landed_at)")}) AS run_date
        FROM dated GROUP BY feed_date),
    batch AS ({sql.select_first_per_compound("day_rows JOIN runs USING (feed_date)", _RUN_ORDER)})
    {sql.upsert_batch(labels="feed_date, run_date")}"""

"""Queries on the feed's files and their selection by manifests, the schedule and load requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.operators import audit, requests, schedule, worklist
from molharbor.plans import sql
from molharbor.sinks.journal import Journal
from molharbor.sources.tables import read_delivered_rows, read_table, read_tables
from molharbor.storage import checkpoint, make_output_path


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every feed file with its feed date or archive year, file kind and row count."""
    files = worklist.catalog(
        read_table(spark, data_dir, "feed_files").select("file_path")
    )
    return audit.with_row_totals(files, read_delivered_rows(spark, data_dir))


FEED_CATALOG_SQL = f"""
    SELECT file_path, {sql.directory("file_path")} AS dir_path,
           regexp_extract(file_path, '[^/]*$') AS file_name, {sql.parse_feed_date("file_path")} AS feed_date,
           {sql.extract_archive_dir("file_path")}[:4]::INT AS archive_year,
           CASE WHEN feed_date NOTNULL AND file_name = 'newfiles.txt' THEN 'manifest'
                WHEN feed_date NOTNULL AND file_name LIKE '%.chemicals.tsv.gz' THEN 'daily'
                WHEN archive_year NOTNULL AND file_name LIKE '%.tsv.gz' THEN 'archive'
                ELSE 'other' END AS file_kind,
           (SELECT count(*) FROM {sql.DELIVERED_ROWS} r WHERE r.file_path = f.file_path) AS row_total
    FROM feed_files f"""


def resolve_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's files in load order from its manifest, falling back to its directory."""
    listing, daily_rows = read_tables(spark, data_dir, "feed_files", "daily_rows")
    files = worklist.day_files(listing).where("listed")
    return audit.with_row_totals(
        files.select("feed_date", "file_path", "file_seq", "resolved_by"), daily_rows
    )


DAILY_FILES_SQL = f"""
    WITH {sql.DAILY_FEED_CTE}
    SELECT feed_date, file_path, file_seq::INT AS file_seq, resolved_by, count(line_no) AS row_total
    FROM day_files LEFT JOIN daily_rows USING (file_path) GROUP BY ALL"""


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each manifest entry as selected, filtered out, duplicated or missing its file."""
    return worklist.audit_manifests(read_table(spark, data_dir, "feed_files"))


MANIFEST_AUDIT_SQL = f"""
    WITH {sql.DAILY_FEED_CTE}
    SELECT feed_date, entry_no::INT AS entry_no, 'frontfile' || line AS named_path,
           CASE WHEN line NOT LIKE '%chemicals%' THEN 'not_chemicals'
                WHEN line LIKE '%supp%' THEN 'supplement'
                WHEN 'frontfile' || line NOT IN (SELECT file_path FROM feed_files) THEN 'absent'
                WHEN EXISTS (FROM manifest_lines e WHERE e.feed_date = m.feed_date
                             AND e.line = m.line AND e.entry_no < m.entry_no) THEN 'repeated'
                ELSE 'selected' END AS verdict
    FROM manifest_lines m WHERE line <> ''"""


def plan_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load mode and input size of each queued load request without running it."""
    tables = read_tables(spark, data_dir, "load_requests", "daily_rows", "archive_rows")
    return requests.compute_request_sizes(*tables)


# Defines `calls`: load requests with their mode. The predicates below match a request to the
# archive years or feed dates it selects.
REQUESTS_CTE = """
    calls AS (
        SELECT *, CASE WHEN frontfile IS FALSE THEN 'backfill'
                       WHEN coalesce(custom_year, custom_month, custom_day) IS NULL THEN 'today'
                       WHEN custom_year IS NULL THEN 'invalid'
                       WHEN coalesce(custom_month, custom_day) IS NULL THEN 'year'
                       WHEN custom_month IS NULL THEN 'invalid'
                       WHEN custom_day IS NULL THEN 'month' ELSE 'day' END AS load_mode
        FROM load_requests)"""
YEAR_PREDICATE = """
    load_mode = 'backfill'
    AND archive_year BETWEEN coalesce(start_year, 1950) AND coalesce(end_year, 2018)"""
DAY_PREDICATE = """
    load_mode = 'today' AND feed_date = run_date
    OR load_mode IN ('year', 'month', 'day') AND year(feed_date) = custom_year
       AND month(feed_date) = coalesce(custom_month, month(feed_date))
       AND day(feed_date) = coalesce(custom_day, day(feed_date))"""

REQUEST_SIZES_SQL = f"""
    WITH {REQUESTS_CTE},
    years AS (
        SELECT file_path, {sql.extract_archive_dir("file_path")}[:4]::INT AS archive_year FROM archive_rows),
    days AS (SELECT file_path, {sql.parse_feed_date("file_path")} AS feed_date FROM daily_rows),
    selected AS (
        SELECT request_id, file_path FROM calls JOIN years ON {YEAR_PREDICATE}
        UNION ALL
        SELECT request_id, file_path FROM calls JOIN days ON {DAY_PREDICATE})
    SELECT request_id, load_mode, count(DISTINCT {sql.directory("file_path")}) AS dir_total,
           count(DISTINCT file_path) AS file_total, count(file_path) AS row_total
    FROM calls LEFT JOIN selected USING (request_id) GROUP BY ALL"""


def missing_and_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with a missing or late delivery, flagging those in the backlog."""
    listing, backlog_lines = read_tables(spark, data_dir, "feed_files", "backlog_lines")
    return (
        schedule.find_delivery_gaps(listing)
        .join(schedule.parse_backlog_days(backlog_lines), "feed_date", "left")
        .withColumn("in_backlog", F.col("line_no").isNotNull())
        .drop("line_no")
    )


DELIVERY_GAPS_SQL = f"""
    WITH {sql.DAILY_FEED_CTE},
    calendar AS (
        SELECT unnest(generate_series(min(feed_date), max(feed_date), INTERVAL 1 DAY))::DATE
            AS feed_date
        FROM dated)
    SELECT feed_date, if(count(file_path) = 0, 'missing', 'late') AS day_status,
           ({sql.to_utc_date("max(landed_at)")} - feed_date)::INT AS days_late,
           strftime(feed_date, 'frontfile/%Y/%m/%d') IN (SELECT line_text FROM backlog_lines)
               AS in_backlog
    FROM calendar LEFT JOIN dated USING (feed_date)
    GROUP BY feed_date HAVING coalesce(days_late, 1) > 0"""


def backlog_carry_over(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2019, 3, 15),
    journal_dir: str | None = None,
) -> DataFrame:
    """Report which due days can load on ``as_of`` and how many compounds each contributes.

    Days that are still missing are saved as the new backlog.
    """
    tables = read_tables(spark, data_dir, "feed_files", "daily_rows", "backlog_lines")
    backlog_report = checkpoint(audit.audit_backlog(*tables, as_of))
    missing_days = sorted(
        backlog_report.where("still_missing").select("load_seq", "feed_date").collect()
    )
    journal = Journal(spark, journal_dir or make_output_path(spark, "journal"))
    journal.save_backlog(day for _, day in missing_days)
    return backlog_report


# Defines `due`: the days to load, with the default run date first and the backlog after it.
DUE_DAYS_CTE = f"""
    asked AS (
        SELECT DATE '2019-03-15' AS feed_date, 0 AS turn, 0 AS line_no
        UNION ALL
        SELECT {sql.parse_directory_date("line_text")}, 1, line_no FROM backlog_lines),
    due AS (
        SELECT feed_date, row_number() OVER (ORDER BY min(turn), min(line_no))::INT AS load_seq
        FROM asked WHERE feed_date IS NOT NULL GROUP BY feed_date)"""

SETTLED_BACKLOG_SQL = f"""
    WITH {sql.DAILY_FEED_CTE}, {DUE_DAYS_CTE},
    won AS ({sql.select_first_per_compound("day_rows JOIN due USING (feed_date)", "load_seq")})
    SELECT feed_date, load_seq, feed_date NOT IN (SELECT feed_date FROM dated) AS still_missing,
           (SELECT count(*) FROM won WHERE won.feed_date = due.feed_date) AS compounds_won
    FROM due"""


def last_file_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file kept and compounds lost per day and directory by the legacy rule."""
    return audit.last_file_losses(
        *read_tables(spark, data_dir, "feed_files", "daily_rows")
    )


LAST_FILE_LOSSES_SQL = f"""
    WITH {sql.DAILY_FEED_CTE},
    files AS (
        SELECT feed_date, file_path, {sql.directory("file_path")} AS dir_path,
               first(file_path) OVER (
                   PARTITION BY feed_date, dir_path ORDER BY last_entry_no DESC, file_path DESC)
                   AS kept_path
        FROM day_files),
    kept AS (
        SELECT DISTINCT feed_date, chem_id, true AS is_kept
        FROM files JOIN daily_rows USING (file_path) WHERE file_path = kept_path)
    SELECT feed_date, dir_path, kept_path, count(DISTINCT file_path) - 1 AS files_dropped,
           count(DISTINCT chem_id) FILTER (is_kept IS NULL) AS compounds_lost
    FROM files LEFT JOIN daily_rows USING (file_path) LEFT JOIN kept USING (feed_date, chem_id)
    GROUP BY ALL"""


def unloaded_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered compounds missing from the store because no selected file contains them."""
    tables = read_tables(spark, data_dir, "feed_files", "daily_rows", "structures")
    return audit.find_unloaded_compounds(*tables)


UNLOADED_COMPOUNDS_SQL = f"""
    WITH {sql.DAILY_FEED_CTE}
    SELECT chem_id, count(*) AS row_total, count(DISTINCT file_path) AS file_total,
           min(file_path) AS first_path
    FROM daily_rows WHERE chem_id IS NOT NULL AND chem_id NOT IN (SELECT chem_id FROM structures)
    GROUP BY chem_id HAVING NOT bool_or(file_path IN (SELECT file_path FROM day_files))"""

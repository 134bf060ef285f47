"""Dry-run audits of loads: what each batch contains, adds, changes or misses."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molharbor.operators import schedule, worklist
from molharbor.operators.joins import lookup_join
from molharbor.operators.merge import join_old_and_new
from molharbor.operators.pruning import build_path_range_filter
from molharbor.operators.screening import is_accepted
from molharbor.operators.sizing import SizedDataFrame, checkpoint_and_measure
from molharbor.schema import KEY, TEXT_COLUMNS


def with_row_totals(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``row_total``, the count of ``rows`` per ``file_path``, to a table of files."""
    row_counts = rows.groupBy("file_path").agg(F.count("*").alias("row_total"))
    joined = files.join(row_counts, "file_path", "left")
    return joined.select(*files.columns, F.zeroifnull("row_total").alias("row_total"))


def compounds_by(
    rows: DataFrame, work_list: SizedDataFrame, *columns: str
) -> DataFrame:
    """Return each row's ID with ``columns`` from every listed work list entry for its file."""
    entries = work_list.narrowed(
        work_list.rows.where("listed").select("file_path", *columns)
    )
    ids = rows.where(build_path_range_filter(entries.rows)).select("file_path", KEY)
    return lookup_join(ids, entries, "file_path").drop("file_path")


def batch_totals(
    batches: DataFrame, batch_keys: DataFrame, stored: DataFrame
) -> DataFrame:
    """Compute per-batch metrics as if the batches were loaded sequentially into ``stored``.

    ``batches`` has one row per ``batch_seq``, and ``batch_keys`` lists the compound IDs in each.
    The result adds the sums of any other columns of ``batch_keys``, then ``compounds``,
    ``new_compounds`` and ``final_count``.

    A compound is new in the first batch that contains it, so the merges need not be replayed and
    only IDs are shuffled. The store is treated as a batch with a null ``batch_seq``, which sorts
    first. No window partition holds more than one row per batch.
    """
    sums = {
        name: F.sum(name).alias(name)
        for name in batch_keys.drop(KEY, "batch_seq").columns
    }
    is_new = F.row_number().over(Window.partitionBy(KEY).orderBy("batch_seq")) == 1
    totals = (
        batch_keys.unionByName(stored.select(KEY), allowMissingColumns=True)
        .groupBy(KEY, "batch_seq")
        .agg(F.col(KEY).isNotNull().alias("is_compound"), *sums.values())
        .withColumn("is_new", F.col("is_compound") & is_new)
        .groupBy("batch_seq")
        .agg(
            *sums.values(),
            F.count_if("is_compound").alias("compounds"),
            F.count_if("is_new").alias("new_compounds"),
        )
    )
    return (
        batches.join(totals, "batch_seq", "full")
        .fillna(0, [*sums, "compounds", "new_compounds"])
        .withColumn(
            "final_count", F.sum("new_compounds").over(Window.orderBy("batch_seq"))
        )
        .where(F.col("batch_seq").isNotNull())
    )


def audit_daily_loads(
    listing: DataFrame, rows: DataFrame, stored: DataFrame
) -> DataFrame:
    """Report the files, compounds, new compounds and store size for each delivered day."""
    work_list = checkpoint_and_measure(
        worklist.assign_daily_batches(worklist.day_files(listing)).where("listed")
    )
    file_paths = F.array_join(F.sort_array(F.collect_list("file_path")), ", ")
    days = (
        work_list.rows.unionByName(
            schedule.get_delivered_days(listing), allowMissingColumns=True
        )
        .groupBy("feed_date")
        .agg(
            file_paths.alias("loaded_files"),
            F.unix_date("feed_date").alias("batch_seq"),
        )
    )
    batch_keys = compounds_by(rows.where(is_accepted()), work_list, "batch_seq")
    return batch_totals(days, batch_keys, stored).drop("batch_seq")


def audit_backfill(
    listing: DataFrame,
    rows: DataFrame,
    stored: DataFrame,
    start_year: int,
    end_year: int,
) -> DataFrame:
    """Report each archive directory's row counts through validation and each deduplication step."""
    work_list = worklist.build_backfill_worklist(listing, start_year, end_year)
    has_id = F.col(KEY).isNotNull()
    row_total = F.col("row_total")
    # Null out the ID of rejected rows so that they form one group per file.
    per_file = (
        lookup_join(
            rows, work_list.select("file_path", "batch_seq", "file_seq"), "file_path"
        )
        .groupBy("batch_seq", "file_seq", F.when(is_accepted(), F.col(KEY)).alias(KEY))
        .agg(F.count("*").alias("row_total"))
        .withColumn("rejected_rows", F.when(~has_id, row_total))
        .withColumn("file_compounds", has_id.cast("long"))
        .drop("file_seq")
    )
    directories = worklist.list_archive_directories(listing, start_year, end_year)
    return batch_totals(directories, per_file, stored).drop("batch_seq")


def audit_backlog(
    listing: DataFrame, rows: DataFrame, backlog_lines: DataFrame, as_of: date
) -> DataFrame:
    """Report whether ``as_of`` and each queued day is missing, and how many compounds it supplies.

    A compound delivered on several days counts towards the one with the lowest ``load_seq``.
    """
    due_days = checkpoint_and_measure(schedule.get_due_days(backlog_lines, as_of)).rows
    work_list = checkpoint_and_measure(
        worklist.day_files(listing).join(due_days, "feed_date")
    )
    compound_counts = (
        compounds_by(rows.where(is_accepted()), work_list, "load_seq")
        .groupBy(KEY)
        .agg(F.min("load_seq").alias("load_seq"))
        .groupBy("load_seq")
        .count()
    )
    return (
        due_days.join(schedule.get_delivered_days(listing), "feed_date", "left")
        .join(compound_counts, "load_seq", "left")
        .select(
            "feed_date",
            "load_seq",
            F.col("landed_on").isNull().alias("still_missing"),
            F.zeroifnull("count").alias("compounds_won"),
        )
    )


def last_file_losses(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Count the files and compounds lost per day and directory if only its last file is read."""
    files = checkpoint_and_measure(
        worklist.mark_last_per_directory(worklist.day_files(listing)).where("listed")
    )
    drops_files = F.bool_or(~F.col("is_last")).over(Window.partitionBy("feed_date"))
    affected = files.narrowed(
        files.rows.withColumn("_affected", drops_files).where("_affected")
    )
    ids = compounds_by(
        rows.dropna(subset=KEY), affected, "feed_date", "dir_path", "is_last"
    )
    retained_ids = ids.where("is_last").select("feed_date", KEY).distinct()
    loss_counts = (
        ids.where(~F.col("is_last"))
        .distinct()
        .join(retained_ids, [KEY, "feed_date"], "left_anti")
        .groupBy("feed_date", "dir_path")
        .agg(F.count("*").alias("compounds_lost"))
    )
    return (
        files.rows.groupBy("feed_date", "dir_path")
        .agg(
            F.max_by("file_path", "is_last").alias("kept_path"),
            (F.count("*") - 1).alias("files_dropped"),
        )
        .join(loss_counts, ["feed_date", "dir_path"], "left")
        .fillna({"compounds_lost": 0})
    )


def find_unloaded_compounds(
    listing: DataFrame, rows: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return delivered compounds that are not in the store and appear only in unselected files."""
    selected = (
        worklist.day_files(listing)
        .where("listed")
        .select("file_path", "listed")
        .distinct()
    )
    ids = rows.select("file_path", KEY).where(F.col(KEY).isNotNull())
    flagged = lookup_join(ids, checkpoint_and_measure(selected), "file_path", "left")
    covered_ids = (
        flagged.where("listed").select(KEY).unionByName(stored.select(KEY)).distinct()
    )
    return (
        flagged.where(F.col("listed").isNull())
        .groupBy(KEY, "file_path")
        .count()
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("row_total"),
            F.count("*").alias("file_total"),
            F.min("file_path").alias("first_path"),
        )
        .join(covered_ids, KEY, "left_anti")
    )


def change_set(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Classify the change a full-row upsert would make to each compound of a deduplicated batch."""
    old, new = F.col("old"), F.col("new")
    loses_value = reduce(
        or_, (old[c].isNotNull() & new[c].isNull() for c in TEXT_COLUMNS)
    )
    return join_old_and_new(stored, batch, "right").select(
        KEY,
        F.when(old.isNull(), "insert")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("update")
        .alias("change_type"),
        (old.isNotNull() & ~old["std_inchi"].eqNullSafe(new["std_inchi"])).alias(
            "inchi_changed"
        ),
        loses_value.alias("loses_value"),
    )


def reconcile(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the compounds that differ between the store and the deduplicated archive."""
    old, new = F.col("old"), F.col("new")
    finding = (
        F.when(old.isNull(), "archive_only")
        .when(new.isNull(), "store_only")
        .otherwise("different")
    )
    return (
        join_old_and_new(stored, archived)
        .where(~old.eqNullSafe(new))
        .select(
            KEY,
            finding.alias("finding"),
            old["std_inchi"].alias("stored_inchi"),
            new["std_inchi"].alias("archive_inchi"),
        )
    )

"""Build work lists from the feed listing to define which files a load reads and in what order.

A *listing* has one row per file: ``file_path``, ``landed_at`` and, for manifests,
``manifest_text``. A *work list* has one row for each time a file is to be loaded, with

* ``batch_seq``: the batch number. Batches are applied to the store in ascending order.
* ``day_seq`` and ``file_seq``: the order within the batch. The first row per compound is kept.
* ``listed``: false for a path that is referenced by a manifest but missing from the feed.

This module operates on file paths only and never reads the data files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molharbor.functions import paths

# A manifest entry is selected if it contains DATA_MARKER but not SUPPLEMENT_MARKER.
DATA_MARKER = "chemicals"
SUPPLEMENT_MARKER = "supp"

# Default range of archive years for a backfill.
FIRST_ARCHIVE_YEAR = 1950
LAST_ARCHIVE_YEAR = 2018


def catalog(listing: DataFrame) -> DataFrame:
    """Add each file's directory, name, feed date or archive year, and kind to the listing."""
    file_name = F.col("file_name")
    has_feed_date = F.col("feed_date").isNotNull()
    file_kind = (
        F.when(has_feed_date & (file_name == paths.MANIFEST_NAME), "manifest")
        .when(has_feed_date & file_name.endswith(paths.DAILY_SUFFIX), "daily")
        .when(
            F.col("archive_year").isNotNull()
            & file_name.endswith(paths.ARCHIVE_SUFFIX),
            "archive",
        )
        .otherwise("other")
    )
    path_cols = {
        "dir_path": paths.dir_path("file_path"),
        "file_name": paths.file_name("file_path"),
        "feed_date": paths.feed_date("file_path"),
        "archive_year": paths.archive_year("file_path"),
    }
    return listing.withColumns(path_cols).withColumn("file_kind", file_kind)


def audit_manifests(listing: DataFrame) -> DataFrame:
    """Every non-empty manifest line, with the reason why its file is or is not loaded."""
    entries = _mentions(listing).where(F.col("entry_no") > 0)
    first_entry_no = F.min("entry_no").over(
        Window.partitionBy("feed_date", "file_path")
    )
    status = (
        F.when(~F.col("line").contains(DATA_MARKER), "not_chemicals")
        .when(F.col("line").contains(SUPPLEMENT_MARKER), "supplement")
        .when(~F.col("listed"), "absent")
        .when(F.col("entry_no") > first_entry_no, "repeated")
        .otherwise("selected")
    )
    return entries.select(
        "feed_date",
        "entry_no",
        F.col("file_path").alias("named_path"),
        status.alias("verdict"),
    )


def day_files(listing: DataFrame) -> DataFrame:
    """Resolve the daily files to load, with one row per ``feed_date`` and ``file_path``.

    Dates with a manifest use the files it selects, in line order, even if it selects none. Other
    dates use the data files in their directory, sorted by name. ``file_seq`` numbers each date's
    listed files from 1 by first occurrence, and ``last_entry_no`` records the last occurrence.
    """
    line = F.col("line")
    is_listing_row = F.col("entry_no") == 0
    has_manifest = F.bool_or(is_listing_row & _is_manifest()).over(
        Window.partitionBy("feed_date")
    )
    selected_by_listing = ~F.col("has_manifest") & F.col("file_path").endswith(
        paths.DAILY_SUFFIX
    )
    selected_by_manifest = line.contains(DATA_MARKER) & ~line.contains(
        SUPPLEMENT_MARKER
    )
    resolved_by = (
        F.when(is_listing_row, "listing").otherwise("manifest").alias("resolved_by")
    )
    day_window = Window.partitionBy("feed_date").orderBy(
        F.desc("listed"), "entry_no", "file_path"
    )
    return (
        _mentions(listing)
        .withColumn("has_manifest", has_manifest)
        .where(
            F.when(is_listing_row, selected_by_listing).otherwise(selected_by_manifest)
        )
        .groupBy("feed_date", "file_path", "listed", resolved_by)
        .agg(
            F.min("entry_no").alias("entry_no"),
            F.max("entry_no").alias("last_entry_no"),
        )
        .withColumn("file_seq", F.row_number().over(day_window))
        .drop("entry_no")
    )


def mark_last_per_directory(files: DataFrame) -> DataFrame:
    """Add ``dir_path`` and ``is_last``, which flags the last listed file per date and directory.

    Legacy loaders read only that file. The flag helps reproduce their output and measure data loss.
    """
    descending_window = Window.partitionBy("feed_date", "dir_path").orderBy(
        F.desc("listed"), F.desc("last_entry_no"), F.desc("file_path")
    )
    files = files.withColumn("dir_path", paths.dir_path("file_path"))
    return files.withColumn(
        "is_last", F.col("listed") & (F.row_number().over(descending_window) == 1)
    )


def assign_single_batch(files: DataFrame, day_order: Column | None = None) -> DataFrame:
    """Assign daily files to one batch, ordered by the integer ``day_order`` (default: by date)."""
    day_seq = F.unix_date("feed_date") if day_order is None else day_order
    return files.withColumns({"batch_seq": F.lit(0), "day_seq": day_seq})


def assign_daily_batches(files: DataFrame) -> DataFrame:
    """Assign daily files to one batch per feed date, in date order."""
    return files.withColumns(
        {"batch_seq": F.unix_date("feed_date"), "day_seq": F.lit(0)}
    )


def list_archive_directories(
    listing: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """List archive directories in an inclusive year range, numbered as batches in name order."""
    directories = (
        _filter_archive_files(listing, start_year, end_year)
        .select("archive_dir")
        .distinct()
    )
    return directories.withColumn(
        "batch_seq", F.row_number().over(Window.orderBy("archive_dir"))
    )


def build_backfill_worklist(
    listing: DataFrame,
    start_year: int = FIRST_ARCHIVE_YEAR,
    end_year: int = LAST_ARCHIVE_YEAR,
) -> DataFrame:
    """Build a backfill work list with one batch per directory, including supplement files."""
    directory_window = Window.partitionBy("archive_dir").orderBy("file_path")
    return (
        _filter_archive_files(listing, start_year, end_year)
        .where(F.col("file_path").endswith(paths.ARCHIVE_SUFFIX))
        .withColumn("file_seq", F.row_number().over(directory_window))
        .join(list_archive_directories(listing, start_year, end_year), "archive_dir")
        .withColumns({"day_seq": F.lit(0), "listed": F.lit(True)})
    )


def renumber_batches(worklist_df: DataFrame, stage_col: str) -> DataFrame:
    """Renumber batches sequentially across combined work lists, ordered by ``stage_col``."""
    batches = worklist_df.select(stage_col, "batch_seq").distinct()
    numbered_batches = batches.withColumn(
        "_seq", F.row_number().over(Window.orderBy(stage_col, "batch_seq"))
    )
    joined_df = worklist_df.join(numbered_batches, [stage_col, "batch_seq"])
    return joined_df.drop("batch_seq").withColumnRenamed("_seq", "batch_seq")


def _filter_archive_files(
    listing: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    return listing.select(
        "file_path",
        paths.archive_dir("file_path").alias("archive_dir"),
        paths.archive_year("file_path").alias("archive_year"),
    ).where(F.col("archive_year").between(start_year, end_year))


def _is_manifest() -> Column:
    return F.col("file_path").endswith(f"/{paths.MANIFEST_NAME}")


def _mentions(listing: DataFrame) -> DataFrame:
    """Return the listing and manifest entries per feed date, flagging paths that exist in the feed.

    Rows from the listing have ``entry_no`` 0. Manifest entries are numbered from 1.
    """
    is_day_manifest = _is_manifest() & F.col("feed_date").isNotNull()
    text = F.coalesce(
        F.when(is_day_manifest, F.concat(F.lit("\n"), "manifest_text")), F.lit("")
    )
    entries = F.posexplode(F.split(text, r"\r?\n")).alias("entry_no", "line")
    is_listing_row = F.col("entry_no") == 0
    referenced_path = F.concat(F.lit(paths.DAILY_ROOT), "line")
    return (
        listing.withColumn("feed_date", paths.feed_date("file_path"))
        .select("feed_date", "file_path", entries)
        .where(is_listing_row | (F.col("line") != ""))
        .withColumn(
            "file_path",
            F.when(is_listing_row, F.col("file_path")).otherwise(referenced_path),
        )
        .withColumn(
            "listed", F.bool_or(is_listing_row).over(Window.partitionBy("file_path"))
        )
        .where(F.col("feed_date").isNotNull())
    )

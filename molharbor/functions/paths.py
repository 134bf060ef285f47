"""The feed's directory layout, and expressions that extract dates and years from its paths.

Paths are relative to the feed's root::

    frontfile/YYYY/MM/DD/newfiles.txt          daily manifest (optional)
    frontfile/YYYY/MM/DD/*.chemicals.tsv.gz    daily data files
    backfile/YYYY[_suffix]/*.tsv.gz            archive files
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Directory and file names defined by the publisher.
DAILY_ROOT = "frontfile"
ARCHIVE_ROOT = "backfile"
MANIFEST_NAME = "newfiles.txt"
DAILY_SUFFIX = ".chemicals.tsv.gz"
ARCHIVE_SUFFIX = ".tsv.gz"

_DAY_DIRECTORY = rf"\A{DAILY_ROOT}/((?!0000)[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})"
_ARCHIVE_DIRECTORY = rf"\A{ARCHIVE_ROOT}/(([0-9]{{4}})(?:_[^/]*)?)"
_FILE_NAME_PATTERN = r"/[^/]*\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def day_folder(day: date) -> str:
    """Return the daily directory for a date."""
    return period_folder(day.year, day.month, day.day)


def period_folder(year: int, month: int | None = None, day: int | None = None) -> str:
    """Return the directory containing the daily files for a year, month or day."""
    month_day_parts = [f"{part:02d}" for part in (month, day) if part is not None]
    return "/".join([DAILY_ROOT, f"{year:04d}", *month_day_parts])


def dir_path(path: Column | str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def file_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def directory_date(directory: Column | str) -> Column:
    """Extract the date from a daily directory path; null for other paths and invalid dates."""
    return _extract_date(directory, _DAY_DIRECTORY + r"\z")


def feed_date(path: Column | str) -> Column:
    """Extract the date of a file directly under a daily directory; null otherwise."""
    return _extract_date(path, _DAY_DIRECTORY + _FILE_NAME_PATTERN)


def archive_dir(path: Column | str) -> Column:
    """Extract the name of a file's parent directory; null if it is not an archive directory."""
    return F.nullif(
        F.regexp_extract(path, _ARCHIVE_DIRECTORY + _FILE_NAME_PATTERN, 1), F.lit("")
    )


def archive_year(path: Column | str) -> Column:
    """Extract the year prefix of a file's parent archive directory; null for other paths."""
    return F.regexp_extract(path, _ARCHIVE_DIRECTORY + _FILE_NAME_PATTERN, 2).try_cast(
        "int"
    )


def delivery_year(path: Column | str) -> Column:
    """Extract the four-digit year after the daily or archive root, for a file at any depth."""
    pattern = rf"\A(?:{DAILY_ROOT}|{ARCHIVE_ROOT})/([0-9]{{4}})"
    return F.regexp_extract(path, pattern, 1).try_cast("int")


def delivery_date(path: Column | str) -> Column:
    """Extract the date of a file at any depth under a daily directory.

    Falls back to January 1 of the file's delivery year.
    """
    start_of_year = F.make_date(
        F.nullif(delivery_year(path), F.lit(0)), F.lit(1), F.lit(1)
    )
    return F.coalesce(_extract_date(path, _DAY_DIRECTORY + "/"), start_of_year)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _extract_date(text: Column | str, pattern: str) -> Column:
    return F.replace(
        F.regexp_extract(text, pattern, 1), F.lit("/"), F.lit("-")
    ).try_cast("date")

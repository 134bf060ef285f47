"""Relational database backends for stores and compound tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from molharbor.databases.base import Database
from molharbor.databases.jdbc import DIALECTS, JdbcDatabase
from molharbor.databases.sqlite import SqliteDatabase

DATABASE_KINDS = (*DIALECTS, "sqlite")


def open_database(
    spark: SparkSession, kind: str, name: str, **options: Any
) -> Database:
    """Create the database backend for ``kind``, which must be one of ``DATABASE_KINDS``.

    For SQLite and Derby, ``name`` is a path. ``options`` are passed to :class:`JdbcDatabase` or
    :class:`SqliteDatabase`.
    """
    if kind == "sqlite":
        return SqliteDatabase(spark, name, **options)
    return JdbcDatabase(spark, name, kind, **options)

"""Monitor the incoming feed for mentions of the user's compounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molharbor.errors import WriteConflictError
from molharbor.functions import paths
from molharbor.operators.joins import many_to_many_join, prefilter, semi_join
from molharbor.operators.linking import select_linkable_compounds
from molharbor.schema import KEY
from molharbor.sinks.table import VersionedTable
from molharbor.storage import checkpoint
from molharbor.streaming.batches import maintain_table
from molharbor.streaming.seen import WORD_KEY, SeenLines, line_bit, line_word

ALERT_SCHEMA = "compound_id bigint, chem_id bigint, first_date date, last_date date, mention_total bigint"


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create the alerts table."""
    alerts = VersionedTable(spark, path, key="compound_id")
    alerts.create_if_absent(ALERT_SCHEMA)
    return alerts


def keep_alerts(
    stream: DataFrame,
    compounds: DataFrame,
    alerts: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per ``compound_id`` and ``chem_id``, with its date range and mention count.

    Lines are deduplicated by file path and line number, regardless of the watchlist. Each line
    counts only towards the compounds being watched when it first arrives. Use
    :func:`catch_up_alerts` to backfill compounds added later.
    """
    seen_lines = SeenLines(alerts)

    def compute_alert_updates(
        current: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        bitmaps = batch_df.groupBy("file_path", line_word()).agg(
            F.bit_or(line_bit()).alias("bits")
        )
        new_alerts = _build_partial_alerts(
            batch_df, seen_lines.admit(checkpoint(bitmaps), batch_id), compounds
        )
        return checkpoint(
            _aggregate_alerts(
                new_alerts.unionByName(semi_join(current, new_alerts, "compound_id"))
            )
        )

    return maintain_table(
        stream, alerts, compute_alert_updates, alerts.upsert, trigger_interval
    )


def catch_up_alerts(
    history: DataFrame, compounds: DataFrame, alerts: VersionedTable
) -> None:
    """Backfill alerts for ``compounds`` as if they had always been on the watchlist.

    ``compounds`` must include every InChI for each of its IDs, and ``history`` holds the feed rows.
    Only lines the stream has already processed are counted; it will pick up the rest itself. Call
    this only while the stream is stopped.
    """
    base_version = alerts.latest()
    seen_table = SeenLines(alerts).table
    if seen_table.latest().note != base_version.note:
        raise WriteConflictError(
            f"Let the stream of {alerts.path} finish its micro-batch first."
        )
    alerts.upsert(
        checkpoint(
            _aggregate_alerts(
                _build_partial_alerts(history, seen_table.read(), compounds)
            )
        ),
        base_version,
        base_version.note,
    )


def _build_partial_alerts(
    feed_rows: DataFrame, bitmaps: DataFrame, compounds: DataFrame
) -> DataFrame:
    """Build partial alerts per compound and structure from rows whose bits are set in ``bitmaps``.

    Mentions are pre-aggregated per structure before the join with compounds, to avoid row
    explosion when a structure is frequent on both sides.
    """
    watchlist = (
        select_linkable_compounds(compounds).where(F.col("inchi") != "").distinct()
    )
    mentions = feed_rows.select(
        "file_path", "line_no", KEY, F.col("std_inchi").alias("inchi")
    ).dropna()
    feed_date = paths.feed_date("file_path")
    per_bitmap_word = (
        prefilter(mentions, watchlist, "inchi")
        .groupBy("file_path", line_word(), "inchi", KEY)
        .agg(F.bit_or(line_bit()).alias("lines"))
        .join(bitmaps, WORD_KEY)
        .withColumns({"first_date": feed_date, "last_date": feed_date})
        .withColumn(
            "mention_total", F.bit_count(F.col("lines").bitwiseAND(F.col("bits")))
        )
        .where("mention_total > 0 AND first_date IS NOT NULL")
    )
    per_structure = checkpoint(
        per_bitmap_word.groupBy("inchi", KEY).agg(*_alert_aggregations())
    )
    return many_to_many_join(per_structure, watchlist, "inchi").drop("inchi")


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("compound_id", KEY).agg(*_alert_aggregations())


def _alert_aggregations() -> list[Column]:
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("mention_total").alias("mention_total"),
    ]

"""Announce each compound that is new to the store, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from molharbor.operators.dedup import keep_first
from molharbor.operators.merge import get_new_rows
from molharbor.operators.screening import is_accepted
from molharbor.schema import KEY
from molharbor.sinks.table import VersionedTable
from molharbor.streaming.batches import maintain_table

ANNOUNCEMENT_SCHEMA = (
    "chem_id bigint, file_path string, line_no bigint, std_inchi string"
)


def announce_new_compounds(
    stream: DataFrame,
    stored: DataFrame,
    announcements: VersionedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Append one accepted row for each incoming ID that is not already stored or announced.

    The announcements table serves as the deduplication state, so IDs never expire. Spark's
    streaming deduplication is avoided because it would shuffle every row of a hot key to one task.
    """

    def get_new_announcements(
        announced: DataFrame, batch_df: DataFrame, _: int
    ) -> DataFrame:
        existing_keys = stored.select(KEY).unionByName(announced.select(KEY))
        return get_new_rows(
            existing_keys, keep_first(batch_df, [KEY], ["file_path", "line_no"])
        )

    accepted = stream.where(is_accepted()).select(
        KEY, "file_path", "line_no", "std_inchi"
    )
    announcements.create_if_absent(ANNOUNCEMENT_SCHEMA)
    return maintain_table(
        accepted, announcements, get_new_announcements, announcements.append, every
    )

"""Incrementally update the persisted history of the user's links from the daily deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.operators import worklist
from molharbor.operators.dedup import keep_last
from molharbor.operators.link_history import merge_histories, link_periods
from molharbor.operators.linking import select_linkable_compounds
from molharbor.operators.merge import MergePolicy, deduplicate_feed_rows
from molharbor.operators.screening import filter_accepted_rows
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.schema import KEY
from molharbor.sinks.table import TableVersion, VersionedTable
from molharbor.storage import checkpoint


def update_link_history(
    history: VersionedTable,
    compounds: DataFrame,
    store_df: DataFrame,
    listing: DataFrame,
    rows: DataFrame,
) -> TableVersion:
    """Publish each link's validity periods as daily deliveries are applied to ``store_df`` in order.

    Only days after the watermark (the last processed day) are read. Processing resumes from a
    snapshot of the store's InChIs as of that day, saved alongside the history. The history is
    fully recomputed if earlier inputs have changed: a delivery arrived late, or the compounds or
    the initial store differ. Nothing is written if no input has changed.
    """
    base_version = history.latest()
    inchi_table = VersionedTable(history.spark, f"{history.path}/inchis")
    files = checkpoint_and_measure(worklist.day_files(listing).where("listed")).rows
    watermark = F.lit(base_version.note.get("through")).cast("date")
    is_processed = (F.col("feed_date") <= watermark).eqNullSafe(True)
    work_item_hash = F.xxhash64("feed_date", "file_path", "file_seq")
    processed_digest, all_files_digest, last_day = files.agg(
        _multiset_digest(F.when(is_processed, work_item_hash)),
        _multiset_digest(work_item_hash),
        F.max("feed_date"),
    ).first()
    baseline_df = select_linkable_compounds(compounds).withColumn("side", F.lit(0))
    baseline_df = baseline_df.union(store_df.select(KEY, "std_inchi", F.lit(1)))
    (baseline_digest,) = baseline_df.agg(
        _multiset_digest(F.xxhash64(*baseline_df.columns))
    ).first()

    is_incremental = (
        base_version.note.get("files"),
        base_version.note.get("setting"),
    ) == (processed_digest, baseline_digest)
    if is_incremental:
        if processed_digest == all_files_digest:
            return base_version
        store_df = inchi_table.read(inchi_table.version(base_version.note["inchis"]))
        files = files.where(~is_processed)

    # Only the InChIs are needed, so blank the other string columns to avoid reading them.
    rows = filter_accepted_rows(rows).withColumns(
        dict.fromkeys(["smiles", "std_inchikey"], F.lit(""))
    )
    work_list = worklist.assign_daily_batches(files)
    updates = deduplicate_feed_rows(rows, work_list, MergePolicy.APPEND, ["feed_date"])
    updates = checkpoint(updates.select(KEY, "std_inchi", "feed_date"))
    versions = updates.unionByName(
        store_df.select(KEY, "std_inchi"), allowMissingColumns=True
    )
    snapshot = inchi_table.publish(
        keep_last(versions, [KEY], ["feed_date"], [KEY, "std_inchi"])
    )

    periods = link_periods(compounds, store_df, updates)
    metadata = {
        "through": last_day,
        "files": all_files_digest,
        "setting": baseline_digest,
    }
    periods = (
        merge_histories(history.read(base_version), checkpoint(periods))
        if is_incremental
        else periods
    )
    return history.publish(
        periods, base_version, {**metadata, "inchis": snapshot.number}
    )


def _multiset_digest(hashes: Column) -> Column:
    """Aggregate a multiset of hashes into an order-independent string digest."""
    return F.zeroifnull(F.sum(hashes.cast("decimal(28)"))).cast("string")

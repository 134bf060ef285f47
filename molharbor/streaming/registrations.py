"""Link the user's compounds as they are registered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molharbor.operators.joins import lookup_join, semi_join
from molharbor.operators.linking import EXACT, select_linkable_compounds, link_compounds
from molharbor.sinks.table import VersionedTable
from molharbor.storage import checkpoint
from molharbor.streaming.batches import maintain_table

LINK_SCHEMA = "compound_id bigint, chem_id bigint, match_type string"


def link_registrations(
    registrations_df: DataFrame,
    structures_df: DataFrame,
    links: VersionedTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one link per ``compound_id`` and ``chem_id``, in the compound's best tier so far.

    Each micro-batch upserts the full set of links for the IDs it matches, replacing their previous
    links. An ID's first exact match therefore removes its stereo-free links. ``links`` must be
    keyed by ``compound_id``.
    """

    def merge_links(current_df: DataFrame, batch_df: DataFrame, _: int) -> DataFrame:
        new_links_df = checkpoint(
            link_compounds(checkpoint(batch_df.distinct()), structures_df)
        )
        candidates_df = new_links_df.unionByName(
            semi_join(current_df, new_links_df, "compound_id")
        )
        exact_df = candidates_df.where(F.col("match_type") == EXACT)
        fallback_df = candidates_df.where(F.col("match_type") != EXACT)
        exact_ids_df = exact_df.select("compound_id").distinct()
        merged_df = exact_df.unionByName(
            lookup_join(fallback_df, exact_ids_df, "compound_id", "left_anti")
        )
        return checkpoint(merged_df.distinct())

    links.create_if_absent(LINK_SCHEMA)
    return maintain_table(
        select_linkable_compounds(registrations_df),
        links,
        merge_links,
        links.upsert,
        trigger_interval,
    )

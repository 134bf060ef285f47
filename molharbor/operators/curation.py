"""Find groups of stored compounds that a curator may want to merge or complete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.functions.inchi import strip_stereo
from molharbor.operators.components import connected_components
from molharbor.operators.joins import lookup_join
from molharbor.schema import KEY
from molharbor.storage import checkpoint


def shared_inchi_groups(stored: DataFrame) -> DataFrame:
    """Return each ID with a duplicate InChI, using its group's minimum ID as the representative."""
    with_inchi = stored.where(F.col("std_inchi") != "")
    groups = (
        with_inchi.groupBy("std_inchi")
        .agg(F.min(KEY).alias("representative_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )
    members = lookup_join(
        with_inchi.select(KEY, "std_inchi", "smiles"), groups, "std_inchi"
    )
    members = checkpoint(members.drop("std_inchi"))
    smiles_counts = members.groupBy("representative_id").agg(
        F.count_distinct("smiles").alias("smiles_total")
    )
    return lookup_join(
        members.drop("smiles"), smiles_counts, "representative_id"
    ).select(KEY, "representative_id", "group_size", "smiles_total")


def stereo_family_sizes(stored: DataFrame) -> DataFrame:
    """Count records and stereo forms for each flat (stereo-stripped) InChI with stereo records.

    ``flat_chem_id`` is the minimum ID among the flat records, or null if there are none.
    """
    inchi_counts = (
        stored.where(F.col("std_inchi").isNotNull())
        .groupBy("std_inchi")
        .agg(F.count("*").alias("records"), F.min(KEY).alias(KEY))
        .withColumn("flat_inchi", strip_stereo("std_inchi"))
    )
    is_flat = F.col("flat_inchi") == F.col("std_inchi")
    record_count = F.col("records")
    return (
        inchi_counts.groupBy("flat_inchi")
        .agg(
            F.sum(F.when(~is_flat, record_count)).alias("stereo_records"),
            F.count_if(~is_flat).alias("stereo_forms"),
            F.sum(F.when(is_flat, record_count).otherwise(0)).alias("flat_records"),
            F.min(F.when(is_flat, F.col(KEY))).alias("flat_chem_id"),
        )
        .where(F.col("stereo_forms") > 0)
    )


def identity_clusters(rows: DataFrame) -> DataFrame:
    """Cluster IDs that are transitively connected by shared InChIs.

    IDs that share an InChI are linked to its minimum ID rather than pairwise, so the graph has no
    more edges than the table has rows.
    """
    id_inchis = checkpoint(
        rows.select(KEY, "std_inchi").where(F.col(KEY).isNotNull()).distinct()
    )
    with_inchi = id_inchis.where(F.col("std_inchi") != "")
    hubs = (
        with_inchi.groupBy("std_inchi")
        .agg(F.min(KEY).alias("hub"), F.count("*").alias("ids"))
        .where(F.col("ids") > 1)
    )
    members = connected_components(
        lookup_join(with_inchi, hubs, "std_inchi").select(KEY, "hub")
    )
    members = members.toDF(KEY, "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn(KEY, F.col("cluster_id"))
    clustered = lookup_join(members, cluster_sizes, "cluster_id").unionByName(roots)
    return (
        id_inchis.select(KEY)
        .distinct()
        .join(clustered, KEY, "left")
        .select(
            KEY,
            F.coalesce("cluster_id", KEY).alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )

"""Group IDs that represent identical or closely related structures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.operators import curation
from molharbor.plans import sql
from molharbor.sources.tables import read_delivered_rows, read_table


def shared_inchi_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored IDs that share an InChI, which causes link fan-out, to a representative ID."""
    return curation.shared_inchi_groups(read_table(spark, data_dir, "structures"))


SHARED_INCHI_IDS_SQL = """
    SELECT chem_id, min(chem_id) OVER same AS representative_id, count(*) OVER same AS group_size,
           count(DISTINCT smiles) OVER same AS smiles_total
    FROM structures WHERE std_inchi <> '' WINDOW same AS (PARTITION BY std_inchi)
    QUALIFY group_size > 1"""


def stereo_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the store by flat InChI, showing families with no flat record for second-tier links."""
    return curation.stereo_family_sizes(read_table(spark, data_dir, "structures"))


STEREO_FAMILIES_SQL = f"""
    SELECT flat_inchi, count(*) FILTER (std_inchi <> flat_inchi) AS stereo_records,
           count(DISTINCT nullif(std_inchi, flat_inchi)) AS stereo_forms,
           count(*) FILTER (std_inchi = flat_inchi) AS flat_records,
           min(chem_id) FILTER (std_inchi = flat_inchi) AS flat_chem_id
    FROM (SELECT *, {sql.strip_stereo("std_inchi")} AS flat_inchi FROM structures)
    GROUP BY flat_inchi HAVING stereo_records > 0"""


def compound_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster IDs that are connected by a shared InChI anywhere in the store or the feed."""
    store_df = read_table(spark, data_dir, "structures")
    combined_df = read_delivered_rows(spark, data_dir).unionByName(
        store_df, allowMissingColumns=True
    )
    return curation.identity_clusters(combined_df)

"""Link a user's compounds to the store by InChI.

Linking has two tiers:

* ``exact``: the compound's InChI equals a stored InChI.
* ``no_stereo``: its flat InChI (stereo layers removed) equals a stored InChI. Stored InChIs are
  never stripped, so a stereo compound matches the flat record rather than another isomer. This
  fallback applies only to IDs with no exact link, and null IDs are always eligible.

Strings are compared byte for byte, and a null InChI never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.functions.inchi import strip_stereo
from molharbor.operators.joins import (
    compute_salt_counts,
    is_small,
    many_to_many_join,
    prefilter,
    salted_join,
)
from molharbor.schema import KEY
from molharbor.storage import checkpoint

EXACT = "exact"
NO_STEREO = "no_stereo"


def link_compounds(
    compounds: DataFrame,
    stored: DataFrame,
    id_column: str = "compound_id",
    inchi_column: str = "inchi",
    ignore_stereo: bool = True,
) -> DataFrame:
    """Return both IDs and the ``match_type`` for each matching pair of compound and stored rows.

    The result is not deduplicated: duplicate input rows produce duplicate pairs, and stored rows
    that share an InChI each match. ``ignore_stereo=False`` disables the fallback tier.
    """
    input_df = compounds.select(
        compounds[id_column].alias("id"), compounds[inchi_column].alias("inchi")
    ).where(F.col("inchi").isNotNull())
    stored_inchis_df = select_stored_inchis(stored)
    if ignore_stereo:
        exact_df, fallback_df = _join_match_tiers(input_df, stored_inchis_df)
        links_df = exact_df.select("id", KEY, F.lit(EXACT)).union(
            fallback_df.select("id", KEY, F.lit(NO_STEREO))
        )
    else:
        links_df = many_to_many_join(input_df, stored_inchis_df, "inchi").select(
            "id", KEY, F.lit(EXACT)
        )
    return links_df.toDF(id_column, KEY, "match_type")


def _join_match_tiers(
    input_df: DataFrame, stored_inchis_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    if is_small(input_df) and not is_small(stored_inchis_df):
        # Common case: one scan of the store finds the rows for both tiers without a shuffle.
        stored_inchis_df = checkpoint(
            prefilter(stored_inchis_df, explode_join_keys(input_df), "inchi")
        )
    # Only flat stored records can match in the fallback tier, and a flat compound that would match
    # there already has an exact match.
    flat_inchi = strip_stereo("inchi")
    is_flat = strip_stereo("inchi") == F.col("inchi")
    candidates_df = input_df.where(~is_flat | F.col("id").isNull()).withColumn(
        "inchi", flat_inchi
    )
    stored_salts, input_salts, flat_salts, id_salts = compute_salt_counts(
        *(df.select("inchi") for df in (stored_inchis_df, input_df, candidates_df)),
        candidates_df.select("id"),
    )
    exact_df = salted_join(
        input_df, stored_inchis_df, "inchi", "inner", input_salts, stored_salts
    )
    exact_df = checkpoint(exact_df.select("id", KEY))
    unmatched_df = salted_join(
        candidates_df, exact_df.select("id").distinct(), "id", "left_anti", id_salts
    )
    flat_stored_df = stored_inchis_df.where(is_flat)
    return exact_df, salted_join(
        unmatched_df, flat_stored_df, "inchi", "inner", flat_salts, stored_salts
    )


def select_stored_inchis(stored: DataFrame) -> DataFrame:
    """Select ``chem_id`` and ``inchi`` for stored rows with a non-null InChI."""
    return stored.select(KEY, F.col("std_inchi").alias("inchi")).where(
        F.col("inchi").isNotNull()
    )


def explode_join_keys(compounds: DataFrame) -> DataFrame:
    """Explode each compound row into one row per join key: its original and its flat InChI.

    ``is_own`` marks the original and ``is_flat`` the flat InChI. A compound without stereo layers
    produces a single row with both flags set. Reports use this to resolve both tiers in one join.
    """
    original, flat = F.col("_own"), F.col("_flat")
    return (
        compounds.where(F.col("inchi").isNotNull())
        .withColumns({"_own": F.col("inchi"), "_flat": strip_stereo("inchi")})
        .withColumn(
            "inchi",
            F.explode(
                F.when(original == flat, F.array(original)).otherwise(
                    F.array(original, flat)
                )
            ),
        )
        .withColumns(
            {"is_own": F.col("inchi") == original, "is_flat": F.col("inchi") == flat}
        )
        .drop("_own", "_flat")
    )


def select_linkable_compounds(compounds: DataFrame) -> DataFrame:
    """Select ``compound_id`` and ``inchi``, dropping rows where either is null."""
    return compounds.select("compound_id", "inchi").dropna()

"""Reports on how a user's compounds link to the store.

``compounds`` has ``compound_id``, ``inchi`` and, for set-level reports, ``compound_set``. Links can
far outnumber the rows of either table, so these reports pre-aggregate stored rows by InChI and
avoid materializing pairs that they do not return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molharbor.functions.inchi import (
    layer_differences,
    skeleton,
    strip_stereo,
    strip_stereo_ignore_case,
    tolerant_form,
    strip_whitespace,
    strip_prefix,
)
from molharbor.operators.joins import (
    lookup_join,
    many_to_many_join,
    many_to_one_join,
    prefilter,
)
from molharbor.operators.linking import (
    EXACT,
    NO_STEREO,
    select_linkable_compounds,
    explode_join_keys,
    select_stored_inchis,
)
from molharbor.schema import KEY
from molharbor.storage import checkpoint

# Maximum sets per chunk of a combination. A task pairs each of them with all subsequent sets.
_SETS_PER_CHUNK = 64


def without_exact_match(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows for IDs with no exact link, counting the stored matches of each flat InChI."""
    inchi_stats_df = checkpoint(_aggregate_records_by_inchi(stored, compounds))
    matched_df = many_to_one_join(
        select_linkable_compounds(compounds), inchi_stats_df, "inchi", "left_semi"
    )
    unmatched_df = _exclude_compound_ids(
        compounds.select("compound_id", "inchi"), matched_df
    )
    unmatched_df = unmatched_df.withColumn("flat_inchi", strip_stereo("inchi"))
    flat_stats_df = inchi_stats_df.withColumnRenamed("inchi", "flat_inchi")
    return many_to_one_join(unmatched_df, flat_stats_df, "flat_inchi", "left").select(
        "compound_id",
        "inchi",
        "flat_inchi",
        F.zeroifnull("records").alias("fallback_matches"),
    )


def stereoisomer_links(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Link IDs unmatched in both tiers to stored rows with the same flat InChI."""
    return _join_unmatched_by_form(compounds, stored, strip_stereo)


def skeleton_links(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Link IDs unmatched in both tiers to stored rows with the same atoms and bonds.

    Surrounding whitespace is ignored. Three flags indicate which layers differ, and ``relation``
    summarizes them as the first applicable of 'charge_or_isotope', 'stereoisomer' and 'identical'.
    """
    diff_flags = layer_differences("inchi", "std_inchi")
    relation = (
        F.when(F.col("charge_differs") | F.col("isotope_differs"), "charge_or_isotope")
        .when(F.col("stereo_differs"), "stereoisomer")
        .otherwise("identical")
    )
    pairs_df = _join_unmatched_by_form(compounds, stored, skeleton, "inchi")
    return pairs_df.withColumns(diff_flags).withColumn("relation", relation)


def misspelt_links(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Link IDs unmatched in both tiers after normalizing InChI formatting.

    Both tiers are retried ignoring surrounding whitespace, prefix and case, the fallback tier only
    for IDs that still have no exact match. ``difference`` is the least aggressive normalization
    that produces the match: 'spaces', 'prefix' or 'case'.
    """
    unmatched_df = checkpoint(_get_unmatched_compounds(compounds, stored).distinct())
    normalized_df = _normalize_stored_inchis(stored, tolerant_form)

    def match_tier(match_type: str, inchi: Column) -> DataFrame:
        candidates_df = unmatched_df.withColumns(
            {"_own": strip_whitespace(inchi), "_form": tolerant_form(inchi)}
        )
        input_inchi = F.col("_own")
        stored_inchi = strip_whitespace("std_inchi")
        difference = (
            F.when(input_inchi == stored_inchi, "spaces")
            .when(strip_prefix(input_inchi) == strip_prefix(stored_inchi), "prefix")
            .otherwise("case")
        )
        pairs_df = many_to_many_join(candidates_df, normalized_df, "_form")
        pairs_df = pairs_df.withColumns(
            {"difference": difference, "match_type": F.lit(match_type)}
        )
        return pairs_df.drop("_own", "_form")

    exact_df = checkpoint(match_tier(EXACT, F.col("inchi")))
    fallback_df = checkpoint(match_tier(NO_STEREO, strip_stereo_ignore_case("inchi")))
    return exact_df.unionByName(_exclude_compound_ids(fallback_df, exact_df))


def coverage_by_set(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Count each set's distinct IDs: in total, by match tier, and with ambiguous matches."""
    matches_df = _find_matches(select_linkable_compounds(compounds), stored)
    # An ID links to exactly one stored row if and only if its min and max matched IDs are equal.
    id_bounds = [
        agg_func(F.when(F.col(tier), F.col(bound))).alias(f"{tier}_{bound}")
        for tier in ("is_own", "is_flat")
        for agg_func, bound in ((F.min, "first_id"), (F.max, "last_id"))
    ]
    is_exact = F.col("is_own_first_id").isNotNull()
    tiers_df = (
        matches_df.groupBy("compound_id")
        .agg(*id_bounds)
        .select(
            "compound_id",
            is_exact.alias("is_exact"),
            F.when(is_exact, F.col("is_own_first_id") != F.col("is_own_last_id"))
            .otherwise(F.col("is_flat_first_id") != F.col("is_flat_last_id"))
            .alias("is_ambiguous"),
        )
    )
    members_df = compounds.select("compound_set", "compound_id").dropna(
        subset="compound_id"
    )
    return (
        lookup_join(members_df.distinct(), tiers_df, "compound_id", "left")
        .groupBy("compound_set")
        .agg(
            F.count("*").alias("compounds"),
            F.count_if("is_exact").alias("exact_total"),
            F.count_if(~F.col("is_exact")).alias("no_stereo_total"),
            F.count_if(F.col("is_exact").isNull()).alias("unmatched_total"),
            F.count_if("is_ambiguous").alias("ambiguous_total"),
            (F.count("is_exact") / F.count("*")).alias("linked_share"),
        )
    )


def set_overlaps(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the shared stored compound count and Jaccard index for each pair of overlapping sets.

    Structures are grouped by the combination of sets that link to them. Set pairs are then
    generated once per distinct combination rather than per compound, and every pair appears in the
    result. Large combinations are first split into chunks and distributed across tasks.
    """
    matches_df = _find_matches(
        compounds.select("compound_id", "compound_set", "inchi"), stored
    )
    matches_df = checkpoint(matches_df.drop("inchi", "last_id"))
    exact_df = matches_df.where("is_own")
    linked_df = exact_df.unionByName(
        _exclude_compound_ids(matches_df.where(~F.col("is_own")), exact_df)
    )
    combinations_df = checkpoint(
        linked_df.where(F.col("compound_set").isNotNull())
        .groupBy("first_id", "records")
        .agg(F.sort_array(F.collect_set("compound_set")).alias("sets"))
        .groupBy("sets")
        .agg(F.sum("records").alias("records"))
    )
    sizes_df = combinations_df.select("records", F.explode("sets").alias("set_a"))
    sizes_df = sizes_df.groupBy("set_a").agg(F.sum("records").alias("size_a"))
    chunk_offsets = F.sequence(F.lit(0), F.size("sets") - 1, F.lit(_SETS_PER_CHUNK))
    chunk_sets = F.slice("sets", F.col("start") + 1, _SETS_PER_CHUNK)
    num_partitions = int(
        combinations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    members_df = (
        combinations_df.withColumn("start", F.explode(chunk_offsets))
        .repartition(num_partitions, "start", "sets")
        .select("*", F.posexplode(chunk_sets).alias("position", "set_a"))
    )
    later_sets = F.slice("sets", F.col("start") + F.col("position") + 2, F.size("sets"))
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_total")
    return (
        members_df.select("set_a", F.explode(later_sets).alias("set_b"), "records")
        .groupBy("set_a", "set_b")
        .agg(F.sum("records").alias("shared_total"))
        .join(sizes_df, "set_a")
        .join(sizes_df.toDF("set_b", "size_b"), "set_b")
        .select(
            "set_a",
            "set_b",
            "shared_total",
            (F.col("shared_total") / union_size).alias("jaccard"),
        )
    )


def link_changes(
    compounds: DataFrame, stored: DataFrame, batch: DataFrame
) -> DataFrame:
    """Return the links that upserting ``batch`` would create, remove or move between tiers.

    A link can only change if the load changes the stored row's InChI or the compound's eligibility
    for the fallback tier. Only those pairs are generated.
    """
    join_keys_df = explode_join_keys(select_linkable_compounds(compounds))
    versions_df = checkpoint(
        prefilter(_get_inchi_versions(stored, batch), join_keys_df, "inchi")
    )
    availability_df = versions_df.groupBy("inchi").agg(
        F.bool_or("before").alias("before"), F.bool_or("after").alias("after")
    )
    candidates_df = checkpoint(
        many_to_one_join(join_keys_df, availability_df, "inchi")
        .groupBy("compound_id", "inchi", "before", "after")
        .agg(F.bool_or("is_own").alias("is_own"))
    )
    snapshots = ("before", "after")
    exact_ids_df = (
        candidates_df.where("is_own")
        .groupBy("compound_id")
        .agg(
            *[F.bool_or(snapshot).alias(f"exact_{snapshot}") for snapshot in snapshots]
        )
    )
    tiers_df = (
        lookup_join(candidates_df, exact_ids_df, "compound_id", "left")
        .fillna(False, [f"exact_{snapshot}" for snapshot in snapshots])
        .select(
            "compound_id",
            "inchi",
            *[
                F.when(F.col("is_own"), EXACT)
                .when(~F.col(f"exact_{snapshot}"), NO_STEREO)
                .alias(f"tier_{snapshot}")
                for snapshot in snapshots
            ],
        )
    )
    is_same_tier = F.col("tier_before").eqNullSafe(F.col("tier_after"))
    changed_versions_df = versions_df.where(F.col("before") != F.col("after"))
    pairs_df = many_to_many_join(
        tiers_df.where(~is_same_tier), versions_df, "inchi"
    ).unionByName(
        many_to_many_join(
            tiers_df.where(is_same_tier).dropna(), changed_versions_df, "inchi"
        )
    )
    match_aggs = [
        F.max(F.when(F.col(snapshot), F.col(f"tier_{snapshot}"))).alias(
            f"match_{snapshot}"
        )
        for snapshot in snapshots
    ]
    return (
        pairs_df.groupBy("compound_id", KEY)
        .agg(*match_aggs)
        .where(~F.col("match_before").eqNullSafe(F.col("match_after")))
    )


def _join_unmatched_by_form(
    compounds: DataFrame,
    stored: DataFrame,
    normalize: Callable[[str], Column],
    *columns: str,
) -> DataFrame:
    """Join IDs unmatched in both tiers to stored rows on the normalized InChI."""
    join_key = normalize("inchi").alias("_form")
    unmatched_df = _get_unmatched_compounds(compounds, stored).select(
        "compound_id", *columns, join_key
    )
    normalized_df = _normalize_stored_inchis(stored, normalize)
    return many_to_many_join(
        checkpoint(unmatched_df.distinct()), normalized_df, "_form"
    ).drop("_form")


def _get_unmatched_compounds(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    linkable_df = select_linkable_compounds(compounds)
    return _exclude_compound_ids(linkable_df, _find_matches(linkable_df, stored))


def _normalize_stored_inchis(
    stored: DataFrame, normalize: Callable[[str], Column]
) -> DataFrame:
    return stored.select(
        KEY, "std_inchi", normalize("std_inchi").alias("_form")
    ).dropna()


def _aggregate_records_by_inchi(stored: DataFrame, compounds: DataFrame) -> DataFrame:
    """Return the stored row count and ID range per InChI.

    The result covers the join keys of ``compounds`` found in the store and may include others.
    """
    return (
        prefilter(select_stored_inchis(stored), explode_join_keys(compounds), "inchi")
        .groupBy("inchi")
        .agg(
            F.count("*").alias("records"),
            F.min(KEY).alias("first_id"),
            F.max(KEY).alias("last_id"),
        )
    )


def _find_matches(compounds: DataFrame, stored: DataFrame) -> DataFrame:
    return many_to_one_join(
        explode_join_keys(compounds),
        _aggregate_records_by_inchi(stored, compounds),
        "inchi",
    )


def _exclude_compound_ids(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, excluded_df.select("compound_id").distinct(), "compound_id", "left_anti"
    )


def _get_inchi_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each ID's InChIs, with flags for their presence ``before`` and ``after`` the load."""
    old, new = F.col("old"), F.col("new")
    incoming_df = batch.select(
        KEY, F.col("std_inchi").alias("new"), F.lit(True).alias("loaded")
    )
    return (
        stored.select(KEY, F.col("std_inchi").alias("old"))
        .join(incoming_df, KEY, "full")
        .withColumn("new", F.when(F.col("loaded"), new).otherwise(old))
        .withColumn("inchi", F.explode(F.array(old, F.nullif(new, old))))
        .where(F.col("inchi").isNotNull())
        .select(
            KEY,
            "inchi",
            old.eqNullSafe(F.col("inchi")).alias("before"),
            new.eqNullSafe(F.col("inchi")).alias("after"),
        )
    )

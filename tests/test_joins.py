"""Test that salting distributes hot keys across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from molharbor.operators import joins, sizing
from tests.support import to_multiset, get_physical_plan

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return rows where a third are duplicates with one hot key and another third have null keys."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END AS key",
        "if(id % 3 = 0, 0, id) AS a",
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, ROW_COUNT, 2).selectExpr(
        "nullif(string(id), '2') AS key", "id AS b"
    )


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    salted_df = joins.lookup_join(skewed, lookup, "key", how)
    assert to_multiset(salted_df) == to_multiset(skewed.join(lookup, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_many_to_many_join_handles_skew_on_either_side(spark, skewed):
    right_df = spark.range(ROW_COUNT).selectExpr(
        "string(if(id < 9000, 1, id % 9000)) AS key", "id AS b"
    )
    assert to_multiset(joins.many_to_many_join(skewed, right_df, "key")) == to_multiset(
        skewed.join(right_df, "key")
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_and_null_keys_are_distributed_across_partitions(settings, skewed, lookup):
    with settings({"spark.sql.shuffle.partitions": "32"}):
        assert max_partition_size(skewed.join(lookup, "key", "left")) > ROW_COUNT / 3
        assert (
            max_partition_size(joins.many_to_one_join(skewed, lookup, "key", "left"))
            < ROW_COUNT / 8
        )


@pytest.mark.usefixtures("as_if_large")
def test_only_hot_keys_are_salted(skewed, lookup):
    skewed_salt_counts, lookup_salt_counts = joins.compute_salt_counts(
        skewed.select("key"), lookup.select("key")
    )
    assert (len(skewed_salt_counts), lookup_salt_counts) == (2, {})


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("100k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    settings, skewed, lookup, limit, fits
):
    with settings({"spark.sql.autoBroadcastJoinThreshold": limit}):
        measured = sizing.checkpoint_and_measure(lookup)
        assert (measured.row_total, measured.fits_broadcast) == (ROW_COUNT / 2, fits)
        assert (
            "Broadcast"
            in get_physical_plan(joins.lookup_join(skewed, measured, "key", "left"))
        ) == fits


def test_lookup_underestimated_by_spark_is_not_broadcast(spark, settings, skewed):
    exploded_df = (
        spark.range(1)
        .selectExpr("explode(sequence(1, 50000)) n")
        .selectExpr("string(n) key")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "Broadcast" in get_physical_plan(skewed.join(exploded_df, "key", "left"))
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(skewed, exploded_df, "key", "left")
        )


def test_prefilter_keeps_all_matching_rows(settings, skewed, lookup):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert (
            joins.prefilter(skewed, lookup.where("b = 0"), "key").count()
            == ROW_COUNT / 3
        )
        assert joins.prefilter(skewed, lookup, "key").count() == ROW_COUNT


def test_salted_join_rejects_join_types_unsafe_for_replication(skewed, lookup):
    with pytest.raises(ValueError):
        joins.salted_join(skewed, lookup, "key", "full", {1: 2})


def test_small_table_is_joined_in_one_partition_regardless_of_input_partitions(spark):
    small_table = sizing.checkpoint_and_measure(spark.range(100, numPartitions=50))
    unmatched_df = joins.lookup_join(
        small_table.rows,
        sizing.checkpoint_and_measure(spark.range(10)),
        "id",
        "left_anti",
    )
    assert sorted(row.id for row in unmatched_df.collect()) == list(range(10, 100))
    left_relation = (
        unmatched_df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    )
    assert left_relation.rdd().getNumPartitions() == 1

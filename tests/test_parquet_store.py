"""Tests for the bucketed Parquet store."""

import pytest
from pyspark.sql import functions as F

from molharbor import MergePolicy, ParquetStore
from molharbor.errors import KeyViolationError
from tests.feeds import summarize_store
from tests.support import get_physical_plan


@pytest.fixture
def filled(spark, tmp_path, batch):
    store = ParquetStore(spark, str(tmp_path / "store"), buckets=3)
    store.create_if_absent()
    store.merge(batch("1:old 2:old"))
    return store


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (MergePolicy.REPLACE, "1:old 2:new 3:new"),
        (MergePolicy.KEEP, "1:old 2:old 3:new"),
        (MergePolicy.APPEND, "1:old 2:new 2:old 3:new"),
    ],
)
def test_merge_evaluates_batch_once_without_shuffling_store(
    spark, filled, batch, monkeypatch, policy, expected
):
    original_append, plans = filled.table.append, []
    files_before = set(filled.read().inputFiles())
    evaluation_count = spark.sparkContext.accumulator(0)

    def capture_plan_and_append(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_append(df, *args, **kwargs)

    monkeypatch.setattr(filled.table, "append", capture_plan_and_append)
    instrumented_df = batch("2:new 3:new").withColumn(
        "std_inchi", F.udf(lambda: evaluation_count.add(1))()
    )

    assert filled.merge(instrumented_df, policy) == (2, 2, len(expected.split()))

    assert (summarize_store(filled), evaluation_count.value) == (expected, 2)
    assert [plan.count("hashpartitioning") for plan in plans] == [1]
    assert policy == MergePolicy.APPEND or "Bucketed: true" in plans[0]
    assert policy == MergePolicy.REPLACE or files_before < set(
        filled.read().inputFiles()
    )
    assert "Exchange" not in get_physical_plan(filled.read().groupBy("chem_id").count())
    assert spark.catalog.listTables() == []


def test_empty_or_invalid_batch_leaves_store_unchanged(filled, batch):
    version = filled.table.latest()
    assert filled.merge(batch("")) == (0, 2, 2)
    with pytest.raises(KeyViolationError):
        filled.merge(batch("3:new 3:twice"))
    assert filled.table.latest() == version


def test_bucket_count_is_preserved_unless_overridden(spark, filled, batch):
    for num_buckets, expected in [(None, 3), (5, 5)]:
        ParquetStore(spark, filled.table.path, num_buckets).merge(
            batch(f"2:{expected} 7:new")
        )
        assert filled.table.latest().buckets == expected
        assert summarize_store(filled) == f"1:old 2:{expected} 7:new"


def test_first_keyed_merge_buckets_adopted_data(spark, tmp_path, batch):
    batch("1:old 2:old").write.parquet(str(tmp_path / "existing"))
    store = ParquetStore(spark, str(tmp_path / "store"))
    store.adopt(str(tmp_path / "existing"))
    store.merge(batch("2:new 3:new"), MergePolicy.KEEP)
    assert (summarize_store(store), store.table.latest().buckets) == (
        "1:old 2:old 3:new",
        4,
    )

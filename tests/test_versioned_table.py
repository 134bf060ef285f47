"""Tests for atomic writes to versioned tables."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from molharbor import VersionedTable, storage
from molharbor.errors import (
    KeyViolationError,
    MissingTableError,
    MolharborError,
    WriteConflictError,
)
from tests.support import to_multiset


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table {1}"))


@pytest.fixture
def keyed(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "Bob's 100% [keyed] table {1,2}"), "id", buckets=3
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_read_fails_until_table_is_created(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.create_if_absent("id bigint") == table.create_if_absent("other string")
    assert (table.read().columns, ids(table.read())) == (["id"], [])


def test_reads_have_snapshot_isolation(spark, table):
    table.publish(spark.range(2))
    snapshot_df = table.read()
    table.publish(snapshot_df.withColumn("id", F.col("id") + 10))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])
    assert ids(table.read(table.version(1))) == [0, 1]


def test_append_does_not_rewrite_existing_files(spark, table):
    table.publish(spark.range(1).withColumn("label", F.lit("x")))
    for n in range(1, 4):
        files_before = set(table.read().inputFiles())
        assert table.append(spark.range(n, n + 1)).row_total == n + 1
        assert files_before < set(table.read().inputFiles())
    assert to_multiset(table.read()) == to_multiset(
        [(0, "x"), (1, None), (2, None), (3, None)]
    )


def test_upsert_matches_dict_update_and_bounds_file_count(spark, keyed):
    rng, expected = random.Random(4), {}
    keyed.create_if_absent("step int, id bigint")
    for step, batch_size in enumerate([60, 6, 0, 9]):
        batch = dict.fromkeys(
            rng.sample(range(70) if step == 0 else range(62, 74), batch_size), step
        )
        expected |= batch
        version = keyed.upsert(
            spark.createDataFrame(list(batch.items()), "id long, step int")
        )
        assert to_multiset(keyed.read()) == to_multiset(
            (step, key) for key, step in expected.items()
        )
        assert (
            version.row_total == len(expected) and len(keyed.read().inputFiles()) <= 6
        )


@pytest.mark.parametrize(
    ("write", "bad_ids"),
    [("append", [1]), ("append", [None]), ("publish", [30, 30]), ("publish", [None])],
)
def test_duplicate_or_null_keys_are_rejected(spark, keyed, write, bad_ids):
    keyed.append(spark.range(20), unique=True)
    invalid_df = spark.createDataFrame([(bad_id,) for bad_id in bad_ids], "id long")
    with pytest.raises(KeyViolationError):
        getattr(keyed, write)(invalid_df, unique=True)
    assert ids(keyed.read()) == list(range(20))


def test_first_uniqueness_check_covers_existing_rows(spark, keyed):
    keyed.publish(spark.range(20).union(spark.range(1)))
    with pytest.raises(KeyViolationError):
        keyed.append(spark.range(30, 31), unique=True)


def test_failed_write_is_not_visible_to_readers(spark, table):
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(spark.range(100).where(F.assert_true(F.col("id") < 99).isNull()))
    assert ids(table.read()) == [0, 1]


def test_publish_from_stale_version_raises_write_conflict(spark, table):
    base_version = table.publish(spark.range(1))
    table.publish(spark.range(2), base_version)
    with pytest.raises(WriteConflictError):
        table.publish(spark.range(3), base_version)
    assert ids(table.read()) == [0, 1]


def test_adopted_source_files_are_not_modified(spark, table, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "existing"))
    assert table.adopt(str(tmp_path / "existing")).row_total == 3
    table.publish(table.read().where("id > 0"))
    assert ids(table.read()) == [1, 2]
    assert ids(spark.read.parquet(str(tmp_path / "existing"))) == [0, 1, 2]


def test_record_log_finds_last_record_number(spark, tmp_path):
    log = storage.RecordLog(spark, str(tmp_path / "log"))
    for number in range(12):
        assert log.last_number() == number
        log.append({"number": number + 1})
    assert log.read(7) == {"number": 7}


def test_scratch_folder_is_created_in_shared_folder_and_cleaned_up(spark):
    with storage.scratch_folder(spark, "test") as folder:
        assert folder.startswith(
            storage.qualified(spark, storage.get_shared_folder(spark))
        )
        assert Path(urlsplit(folder).path).is_dir()
    assert not storage.exists(spark, folder)


def test_cluster_does_not_fall_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MolharborError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))

"""Tests for streaming jobs with incremental input, restarts and replays."""

import os
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from molharbor import FileFeed, VersionedTable, alert_table, catch_up_alerts
from molharbor.plans import streams
from molharbor.sources.tables import read_tables, stream_table
from molharbor.storage import RecordLog
from molharbor.streaming.announcements import announce_new_compounds
from molharbor.streaming.ingest import ingest_feed, watch_feed
from tests import awkward
from tests.feeds import make_data_file, summarize_store, write_file
from tests.support import assert_matches_sql, to_multiset, run_sql

TABLES = awkward.generate_tables(seed=2)


class IncrementalTableSource:
    """Simulates a streaming source by appending Parquet files to one table in a data folder."""

    def __init__(self, folder, table_name, static_tables=TABLES):
        self.folder = str(folder)
        self.table = table_name
        self.count = 0
        for name in set(TABLES) - {table_name}:
            awkward.write_rows(
                folder / f"{name}.parquet", name, static_tables.get(name, [])
            )

    def add(self, rows):
        self.count += 1
        staging_path = Path(self.folder, f"{self.table}.parquet", ".arriving")
        awkward.write_rows(staging_path, self.table, rows)
        # Backdate each file's mtime to about a year before the previous one to simulate late data.
        os.utime(staging_path, (0, 1.5e9 - self.count * 3e7))
        staging_path.rename(staging_path.with_name(f"{self.count}.parquet"))


@pytest.fixture
def stop_after_publishing(monkeypatch):
    """Return a callable that injects a stream failure right after the next successful publish."""
    original_write = RecordLog.write

    def write_then_fail(log, number, record):
        original_write(log, number, record)
        if record.get("parts"):
            monkeypatch.setattr(RecordLog, "write", original_write)
            raise RuntimeError("stopped for the test")

    return lambda: monkeypatch.setattr(RecordLog, "write", write_then_fail)


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (streams.stream_late_day_ledger, "daily_rows", streams.DELIVERY_LEDGER_SQL),
        (streams.stream_patent_alerts, "daily_rows", streams.PATENT_ALERTS_SQL),
        (
            streams.stream_link_registrations,
            "house_compounds",
            streams.REGISTERED_LINKS_SQL,
        ),
    ],
    ids=["ledger", "alerts", "links"],
)
def test_job_is_idempotent_across_restarts_and_duplicate_input(
    spark, tmp_path, stop_after_publishing, job, table, statement
):
    rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
    chunk_size = len(rows) // 3
    source = IncrementalTableSource(tmp_path / "data", table)
    target_path = str(tmp_path / "target")

    source.add(rows[:chunk_size])
    job(spark, source.folder, target_path)
    source.add(rows[chunk_size : 2 * chunk_size])
    stop_after_publishing()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, source.folder, target_path)
    source.add(rows[2 * chunk_size :] + rows[::5])

    full_data_dir = awkward.write_tables(tmp_path / "whole", TABLES)
    assert_matches_sql(job(spark, source.folder, target_path), full_data_dir, statement)


def test_new_compounds_are_announced_exactly_once(
    spark, tmp_path, stop_after_publishing
):
    rows = TABLES["daily_rows"]
    source = IncrementalTableSource(tmp_path / "data", "daily_rows")
    target_path = str(tmp_path / "target")
    source.add(rows[1::2])
    stop_after_publishing()
    with pytest.raises(StreamingQueryException):
        streams.stream_new_compounds(spark, source.folder, target_path)
    announced_before_restart = to_multiset(VersionedTable(spark, target_path).read())
    source.add(rows)
    announced = to_multiset(
        streams.stream_new_compounds(spark, source.folder, target_path)
    )

    full_data_dir = awkward.write_tables(tmp_path / "whole", TABLES)
    _, expected = run_sql(full_data_dir, streams.NEW_COMPOUNDS_SQL)
    assert sorted(row[0] for row in announced.elements()) == sorted(
        row[0] for row in expected
    )
    assert announced_before_restart and announced_before_restart < announced
    assert set(announced) <= {(row[2], row[0], row[1], row[4]) for row in rows}


def test_running_stream_processes_new_files(spark, tmp_path, batch):
    source = IncrementalTableSource(tmp_path / "data", "daily_rows", {})
    source.add([("a", 1, 1), ("a", 2, 2)])
    table = VersionedTable(spark, str(tmp_path / "target"))
    stream_df = stream_table(spark, source.folder, "daily_rows")
    query = announce_new_compounds(
        stream_df, batch("1:stored"), table, every="1 second"
    )
    try:
        query.processAllAvailable()
        source.add([("b", 1, 2), ("b", 2, 3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(table.read().select("chem_id", "file_path")) == to_multiset(
        [(2, "a"), (3, "b")]
    )


def test_exact_match_permanently_retracts_stereo_free_links(spark, tmp_path):
    stored_rows = [(1, None, "A", None), (2, None, "B/t1", None), (3, None, "C", None)]
    source = IncrementalTableSource(
        tmp_path / "data", "house_compounds", {"structures": stored_rows}
    )
    for registrations, expected in [
        ([(7, "A/t1"), (8, "A/t2")], [(7, 1, "no_stereo"), (8, 1, "no_stereo")]),
        ([(7, "B/t1")], [(7, 2, "exact"), (8, 1, "no_stereo")]),
        ([(7, "C/t1"), (8, "A/t3")], [(7, 2, "exact"), (8, 1, "no_stereo")]),
    ]:
        source.add(registrations)
        links_df = streams.stream_link_registrations(
            spark, source.folder, str(tmp_path / "links")
        )
        assert to_multiset(links_df) == to_multiset(expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_alerts_are_backfilled_by_catch_up_but_not_by_replay(
    spark, tmp_path, settings, threshold
):
    path = "frontfile/2019/01/26/a.chemicals.tsv.gz"
    day = date(2019, 1, 26)
    feed_rows = [(path, 1, 10, None, "A"), (path, 2, 20, None, "B")]
    source = IncrementalTableSource(
        tmp_path / "data", "daily_rows", {"house_compounds": [(1, "A")]}
    )
    alerts = alert_table(spark, str(tmp_path / "alerts"))

    def run_alert_stream():
        return to_multiset(
            streams.stream_patent_alerts(spark, source.folder, alerts.path)
        )

    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        source.add(feed_rows)
        run_alert_stream()
        watchlist = [(1, "A"), (2, "B")]
        awkward.write_rows(
            tmp_path / "data/house_compounds.parquet", "house_compounds", watchlist
        )
        source.add(feed_rows)
        assert run_alert_stream() == to_multiset([(1, 10, day, day, 1)])

        source.add([(path, 3, 20, None, "B")])
        history_df, compounds_df = read_tables(
            spark, source.folder, "daily_rows", "house_compounds"
        )
        catch_up_alerts(history_df, compounds_df.where("compound_id = 2"), alerts)
        assert to_multiset(alerts.read()) == to_multiset(
            [(1, 10, day, day, 1), (2, 20, day, day, 1)]
        )
        assert run_alert_stream() == to_multiset(
            [(1, 10, day, day, 1), (2, 20, day, day, 2)]
        )


@pytest.mark.parametrize(
    "job", [streams.stream_late_day_ledger, streams.stream_patent_alerts]
)
def test_new_day_does_not_scan_previously_seen_rows(spark, tmp_path, job):
    source = IncrementalTableSource(
        tmp_path / "data", "daily_rows", {"house_compounds": [(1, "A")]}
    )
    source.add(
        [("frontfile/2019/01/25/a", line_no, 10, None, "A") for line_no in range(5000)]
    )
    job(spark, source.folder, str(tmp_path / "target"))
    # Zero out everything except the Parquet footers so that reading any row would fail.
    for file in (tmp_path / "target/seen").rglob("*.parquet"):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(bytes(footer_offset) + content[footer_offset:])
        file.with_name(f".{file.name}.crc").unlink()

    source.add([("frontfile/2019/01/26/a", 1, 11, None, "A")])
    assert job(spark, source.folder, str(tmp_path / "target")).count() == 2


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    source = IncrementalTableSource(tmp_path / "data", "daily_rows")
    source.add(TABLES["daily_rows"][:5])
    table = VersionedTable(spark, str(tmp_path / "target"))
    table.publish(spark.range(1), note={"stream": "another", "batch": 9})
    with pytest.raises(StreamingQueryException, match="another stream checkpoint"):
        streams.stream_new_compounds(spark, source.folder, table.path)


def test_late_files_are_ingested_without_overwriting_newer_data(
    loader, tmp_path, monkeypatch, stop_after_publishing
):
    def run_ingest():
        ingest_feed(
            watch_feed(loader.feed), loader, str(tmp_path / "stream")
        ).awaitTermination()

    late_file = "frontfile/2019/01/02/z.chemicals.tsv.gz"
    referenced_file = "frontfile/2019/01/02/y.chemicals.tsv.gz"
    write_file(
        loader.feed.root,
        "frontfile/2019/01/29/newfiles.txt",
        b"/2019/01/02/y.chemicals.tsv.gz",
    )
    stop_after_publishing()
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_ingest()
    run_ingest()
    assert summarize_store(loader.store) == "1:d1 2:a2 3:b2 4:d2 5:e2"

    for path, rows in {late_file: "1:z1 6:z2", referenced_file: "2:y1"}.items():
        write_file(loader.feed.root, path, make_data_file(rows))
        os.utime(Path(loader.feed.root, path), (0, 1e9))
    original_listing = FileFeed.listing
    listed_folders = []
    monkeypatch.setattr(
        FileFeed,
        "listing",
        lambda *args: listed_folders.extend(args[1]) or original_listing(*args),
    )
    run_ingest()
    assert listed_folders == ["frontfile/2019/01/02", "frontfile/2019/01/29"]
    assert summarize_store(loader.store) == "1:d1 2:y1 3:b2 4:d2 5:e2 6:z2"
    feed_day_by_id = {
        row.chem_id: row.feed_date.day
        for row in loader.store.read("feed_date").collect()
    }
    assert feed_day_by_id == {1: 26, 2: 29, 3: 24, 4: 26, 5: 26, 6: 2}
    assert loader.journal.reports().where("job = 'arrival 1'").first().files == 2

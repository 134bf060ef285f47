"""Test backfills, rebuilds and queued load requests."""

from dataclasses import replace
from datetime import date

import pytest

from molharbor import (
    ParquetStore,
    backfill,
    backfill_in_steps,
    rebuild,
    run_load,
    run_requests,
)
from molharbor.sinks import table
from molharbor.sources.tables import SCHEMAS
from tests.feeds import make_data_file, summarize_store, write_file
from tests.support import to_multiset


def test_backfill_prefers_latest_directory_and_uses_inclusive_bounds(loader):
    backfill(loader, 1950, 1970)
    assert summarize_store(loader.store) == "1:g1 2:h1 3:h2 4:i2"


def test_backfill_reads_only_directories_with_start_year_in_range(loader):
    write_file(loader.feed.root, "backfile/1950_1969/g.tsv.gz", b"damaged for the test")
    backfill(loader, 1960, 1970)
    assert summarize_store(loader.store) == "2:h1 3:h2 4:i2"


def test_reversed_year_range_loads_nothing(loader):
    assert backfill(loader, 1970, 1950).outcome == "empty"


def test_resumed_backfill_skips_completed_directories(loader, monkeypatch):
    def interrupt_before_second_commit(df, key):
        if loader.journal.finished_directories("all"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "require_key", interrupt_before_second_commit)
        backfill_in_steps(loader, "all")
    assert summarize_store(loader.store) == "1:g1 2:g2"

    write_file(loader.feed.root, "backfile/1950_1969/g.tsv.gz", b"damaged for the test")
    assert [report.files for report in backfill_in_steps(loader, "all")] == [2]
    assert to_multiset(
        loader.store.read("archive_dir").select("smiles", "archive_dir")
    ) == to_multiset(
        [("g1", "1950_1969"), ("h1", "1970"), ("h2", "1970"), ("i2", "1970")]
    )
    assert backfill_in_steps(loader, "all") == []


def test_late_arriving_directory_does_not_overwrite_newer_data(loader):
    backfill_in_steps(loader, "all", years_per_step=100)
    write_file(loader.feed.root, "backfile/1960/x.tsv.gz", make_data_file("1:x1 2:x2"))
    backfill_in_steps(loader, "all", years_per_step=100)
    assert summarize_store(loader.store) == "1:x1 2:h1 3:h2 4:i2"


def test_rebuild_applies_daily_files_after_archive(loader):
    write_file(loader.feed.root, "backfile/2018/y.tsv.gz", make_data_file("1:y1 6:y2"))
    rebuild(loader)
    assert summarize_store(loader.store) == "1:d1 2:a2 3:b2 4:d2 5:e2 6:y2"
    source_paths = dict(
        loader.store.read("file_path").select("chem_id", "file_path").collect()
    )
    assert source_paths[5] == "frontfile/2018/12/31/e.chemicals.tsv.gz"
    assert source_paths[6] == "backfile/2018/y.tsv.gz"


def test_queued_requests_match_sequential_loads(spark, loader, tmp_path):
    today = date(2019, 1, 24)
    requests_df = spark.createDataFrame(
        [
            (1, today, True, 26, 1, 2019, None, None),
            (2, today, True, 26, None, None, None, None),
            (3, today, False, 26, None, None, 1950, 1970),
            (4, today, None, None, None, None, None, None),
        ],
        SCHEMAS["load_requests"],
    )
    first, rejected, *remaining, run_summary = run_requests(loader, requests_df)

    sequential_loader = replace(
        loader, store=ParquetStore(spark, str(tmp_path / "other"))
    )
    sequential_reports = [
        run_load(sequential_loader, year=2019, month=1, day=26),
        run_load(
            sequential_loader, frontfile=False, day=26, start_year=1950, end_year=1970
        ),
        run_load(sequential_loader, as_of=today),
    ]

    def get_counts(report):
        return report.files, report.compounds, report.new_compounds, report.final_count

    assert (
        summarize_store(loader.store)
        == summarize_store(sequential_loader.store)
        == "1:a1 2:a2 3:b2 4:i2 5:e2"
    )
    assert list(map(get_counts, [first, *remaining])) == list(
        map(get_counts, sequential_reports)
    )
    assert (rejected.outcome, run_summary.final_count) == ("refused", 5)

"""End-to-end tests for daily loads, from source files to the published store."""

from dataclasses import replace
from datetime import date

import pytest

from molharbor import (
    MergePolicy,
    import_backlog,
    load_all_days,
    load_daily,
    replay_schedule,
)
from molharbor.errors import IncompleteDateError, UnreadableFeedError
from molharbor.functions.paths import day_folder
from tests.feeds import make_data_file, summarize_store, write_file
from tests.support import to_multiset, get_physical_plan


def january(day):
    return date(2019, 1, day)


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        pytest.param(
            (2019, 1, 24), "1:a1 2:a2 3:b2", id="without a manifest the listing counts"
        ),
        pytest.param(
            (2019, 1, 26), "1:d1 4:d2 5:e2", id="manifest order beats path order"
        ),
        pytest.param(
            (2019, 1), "1:a1 2:a2 3:b2 4:d2 5:e2", id="in a month the first day wins"
        ),
        pytest.param((2018,), "4:e1 5:e2", id="a year"),
    ],
)
def test_period_loads_as_single_batch(loader, period, expected):
    load_daily(loader, *period)
    assert summarize_store(loader.store) == expected


@pytest.mark.parametrize(
    "day", [24, 25, 28], ids=["empty manifest", "no match", "header only"]
)
def test_empty_batch_writes_nothing(loader, day):
    write_file(loader.feed.root, "frontfile/2019/01/24/newfiles.txt", b"")
    report = load_daily(loader, 2019, 1, day)
    assert (report.outcome, report.final_count, summarize_store(loader.store)) == (
        "empty",
        0,
        "",
    )
    assert loader.store.table.latest().number == 1
    assert loader.journal.backlog() == []


@pytest.mark.parametrize(
    ("policy", "expected", "counts"),
    [
        (MergePolicy.REPLACE, "1:d1 2:a2 3:b2 4:d2 5:e2", (3, 2, 5)),
        (MergePolicy.KEEP, "1:a1 2:a2 3:b2 4:d2 5:e2", (3, 2, 5)),
        (MergePolicy.APPEND, "1:a1 1:d1 2:a2 3:b2 4:d2 5:e2", (3, 3, 6)),
    ],
)
def test_merge_policy_resolves_key_conflicts(loader, policy, expected, counts):
    loader = replace(loader, policy=policy)
    load_daily(loader, 2019, 1, 24)
    report = load_daily(loader, 2019, 1, 26)
    assert summarize_store(loader.store) == expected
    assert (report.compounds, report.new_compounds, report.final_count) == counts

    report_df = loader.journal.reports().where(
        "report_no = 2 AND recorded_at IS NOT NULL"
    )
    assert to_multiset(
        report_df.select("compounds", "new_compounds", "final_count")
    ) == to_multiset([counts])
    files = loader.journal.loaded_files().collect()
    assert {row.file_path for row in files if row.run_id == report.run_id} == {
        "frontfile/2019/01/26/d.chemicals.tsv.gz",
        "frontfile/2018/12/31/e.chemicals.tsv.gz",
    }


def test_day_by_day_load_keeps_latest_records_and_is_idempotent(loader):
    for new_compounds in (5, 0):
        assert load_all_days(loader, day_by_day=True).new_compounds == new_compounds
        assert summarize_store(loader.store) == "1:d1 2:a2 3:b2 4:d2 5:e2"


@pytest.mark.usefixtures("as_if_large")
def test_parsed_rows_are_shuffled_once_regardless_of_file_count(loader, monkeypatch):
    original_merge, plans = loader.store.merge, []

    def capture_plan_and_merge(batch, policy):
        plans.append(get_physical_plan(batch))
        return original_merge(batch, policy)

    monkeypatch.setattr(loader.store, "merge", capture_plan_and_merge)
    load_daily(loader, 2019)
    assert [plan.count("hashpartitioning") for plan in plans] == [1]


def test_last_file_only_reads_one_file_per_directory(loader):
    load_daily(replace(loader, last_file_only=True), 2019, 1, 24)
    assert summarize_store(loader.store) == "2:b1 3:b2"


@pytest.mark.parametrize(
    "parts",
    [{"day": 26}, {"month": 1}, {"day": 26, "month": 1}, {"day": 26, "year": 2019}],
)
def test_incomplete_date_raises(loader, parts):
    with pytest.raises(IncompleteDateError):
        load_daily(loader, **parts)


def test_missing_day_stays_in_backlog_until_data_arrives(loader):
    load_daily(loader, 2019, 1, 27)
    load_daily(loader, as_of=january(23))
    assert loader.journal.backlog() == [january(23), january(27)]

    write_file(
        loader.feed.root,
        "frontfile/2019/01/23/z.chemicals.tsv.gz",
        make_data_file("1:z1 6:z2"),
    )
    load_daily(loader, as_of=january(24))
    assert summarize_store(loader.store) == "1:a1 2:a2 3:b2 6:z2"
    assert loader.journal.backlog() == [january(27)]


def test_failed_day_is_retried_on_next_run(loader):
    path = "frontfile/2019/01/23/z.chemicals.tsv.gz"
    content = make_data_file("1:z1 6:z2")
    # Truncate the file to make the first run fail.
    write_file(loader.feed.root, path, content[:-9])
    with pytest.raises(UnreadableFeedError):
        load_daily(loader, as_of=january(23))
    assert (loader.journal.unfinished_days(), loader.journal.backlog()) == (
        [january(23)],
        [],
    )

    write_file(loader.feed.root, path, content)
    load_daily(loader, as_of=january(24))
    assert summarize_store(loader.store) == "1:a1 2:a2 3:b2 6:z2"
    assert (loader.journal.unfinished_days(), loader.journal.backlog()) == ([], [])


def test_invalid_date_is_not_added_to_backlog(loader):
    assert load_daily(loader, 2019, 2, 30).outcome == "empty"
    assert loader.journal.backlog() == []


def test_load_date_defaults_to_today(loader):
    write_file(
        loader.feed.root,
        f"{day_folder(date.today())}/t.chemicals.tsv.gz",
        make_data_file("7:t1"),
    )
    load_daily(loader)
    assert summarize_store(loader.store) == "7:t1"


def test_backlog_lines_are_imported_in_order(spark, loader):
    lines = [
        "frontfile/2019/01/27",
        "",
        "frontfile/2019/02/30",
        "frontfile/2019/01/03",
    ] * 2
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_no long, line_text string"
    )
    import_backlog(loader.journal, lines_df)
    assert loader.journal.backlog() == [january(27), january(3)]


def test_replay_adds_missing_days_to_backlog(loader):
    loader.journal.save_backlog([january(24), date(2019, 2, 1)])
    replay_schedule(loader)
    assert loader.journal.backlog() == [
        *map(january, [*range(1, 24), 27]),
        date(2019, 2, 1),
    ]

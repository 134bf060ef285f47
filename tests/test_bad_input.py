"""Handling of malformed records and corrupt files during loads. All corruption is synthetic."""

import gzip
import random
from dataclasses import replace
from datetime import date

import pytest

from molharbor import (
    FileFeed,
    FileFormat,
    MergePolicy,
    VersionedTable,
    backfill,
    load_all_days,
    load_daily,
    load_deliveries,
    parse_deliveries,
    recover,
)
from molharbor.errors import StrictLoadError, UnreadableFeedError
from molharbor.sources import lines
from molharbor.sources.tables import SCHEMAS
from tests.feeds import HEADER, make_data_file, summarize_store, gzip_lines, write_file
from tests.support import to_multiset

DAY_DIR = "frontfile/2019/02/01"
LONG_FILE = make_data_file(
    " ".join(f"{n}:{random.Random(n).random()}" for n in range(5000))
)
BAD_FILES = {
    "zero bytes": b"",
    "not gzip": HEADER.encode(),
    "truncated": LONG_FILE[:-500],
    "wrong checksum": LONG_FILE[:-8] + bytes(4) + LONG_FILE[-4:],
    "not UTF-8": LONG_FILE + gzip.compress(b"1\t\xff\t\t\n"),
    "column missing": gzip_lines(
        "Compound ID\tSMILES\tStandard InChi", "1\tC\tInChI=x"
    ),
}


def quarantine(loader):
    return to_multiset(
        loader.journal.quarantine().select(
            "file_path", "line_no", "reason", "line_text"
        )
    )


@pytest.mark.parametrize("damage", BAD_FILES)
def test_bad_file_fails_load_and_preserves_store_and_backlog(loader, damage):
    write_file(loader.feed.root, f"{DAY_DIR}/bad.chemicals.tsv.gz", BAD_FILES[damage])
    loader.journal.save_backlog([date(2019, 1, 24)])
    with pytest.raises(UnreadableFeedError):
        load_daily(loader, as_of=date(2019, 2, 1))
    assert summarize_store(loader.store) == ""
    assert date(2019, 1, 24) in loader.journal.backlog()


def test_unselected_files_are_not_read(loader):
    write_file(
        loader.feed.root, "frontfile/2019/01/26/d_supp.chemicals.tsv.gz", b"broken"
    )
    write_file(loader.feed.root, f"{DAY_DIR}/other.chemicals.tsv.gz", b"broken")
    assert load_daily(replace(loader, strict=True), 2019, 1).final_count == 5


def test_nonexistent_feed_root_raises(spark, loader, tmp_path):
    with pytest.raises(UnreadableFeedError, match="no feed"):
        load_daily(replace(loader, feed=FileFeed(spark, str(tmp_path / "nowhere"))))


@pytest.fixture(params=["small files", "large files", "very many large files"])
def each_way_of_reading(request, monkeypatch):
    if "large" in request.param:
        monkeypatch.setattr(lines, "LARGE_FILE_BYTES", 0)
    if "many" in request.param:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(lines, "GROUP_BYTES", 500)


@pytest.mark.usefixtures("each_way_of_reading")
def test_columns_are_resolved_per_file_and_bad_lines_quarantined(loader):
    first_path = f"{DAY_DIR}/a.chemicals.tsv.gz"
    second_path = f"{DAY_DIR}/b.chemicals.tsv.gz"
    long_key_line = f"4\tC\ti\t{'K' * 28}"
    first_lines = [
        HEADER,
        "1\t\tNA\tk",
        "",
        "1\tC\ti\tk",
        "\t\t\t",
        long_key_line,
        HEADER,
        "5\tC",
    ]
    reordered_header = "Standard InChiKey\tNames\tSMILES\tCompound ID\tStandard InChi\r"
    second_lines = [
        reordered_header,
        'k\t"a\t""b"\t"C/C=C\\"\t 2 \ti\rj\r',
        "k\t\tC#N\tX3\ti\r",
    ]
    write_file(loader.feed.root, first_path, gzip_lines(*first_lines))
    write_file(loader.feed.root, second_path, gzip_lines(*second_lines))

    report = load_daily(loader, 2019, 2)

    assert to_multiset(loader.store.read()) == to_multiset(
        [(1, None, "NA", "k"), (2, "C/C=C\\", "i\rj", "k")]
    )
    assert (report.files, report.rejected_rows) == (2, 5)
    assert quarantine(loader) == to_multiset(
        [
            (first_path, 5, "missing_id", "\t\t\t"),
            (first_path, 6, "key_too_long", long_key_line),
            (first_path, 7, "bad_id", HEADER),
            (first_path, 8, "field_count", "5\tC"),
            (second_path, 3, "bad_id", "k\t\tC#N\tX3\ti"),
        ]
    )


@pytest.mark.usefixtures("each_way_of_reading")
def test_file_shared_by_two_days_is_appended_twice_but_reported_once(loader):
    write_file(
        loader.feed.root,
        f"{DAY_DIR}/a.chemicals.tsv.gz",
        make_data_file("77:good X2:bad"),
    )
    write_file(
        loader.feed.root,
        "frontfile/2019/02/02/newfiles.txt",
        b"/2019/02/01/a.chemicals.tsv.gz",
    )
    report = load_all_days(replace(loader, policy=MergePolicy.APPEND), day_by_day=True)
    assert summarize_store(loader.store).split().count("77:good") == 2
    assert (report.files, report.rejected_rows) == (6, 1)
    assert [row[1:3] for row in quarantine(loader).elements()] == [(3, "bad_id")]


@pytest.mark.usefixtures("each_way_of_reading")
def test_standard_files_are_decompressed_only_in_jvm(loader, monkeypatch):
    monkeypatch.setattr(lines, "unpack_records", None)
    assert backfill(loader).final_count == 4


@pytest.mark.parametrize("padding", [0, 512])
def test_preserves_quoted_newlines_and_quarantines_unterminated_records(
    loader, padding
):
    path = f"{DAY_DIR}/a.chemicals.tsv.gz"
    unterminated = ['3\tC\ti\t"never closed', '6\t"C\nC"\ti\t"k']
    records = [
        '1\tC\ti\t"k\nz"',
        '2\t"a""\r\n\n9\tb"\t"i\n"\tk\r',
        unterminated[0],
        "4\tC\ti\tk",
    ]
    write_file(
        loader.feed.root,
        path,
        gzip_lines(HEADER, *records, '5\t"C"\ti\tk', unterminated[1]) + bytes(padding),
    )
    write_file(
        loader.feed.root, f"{DAY_DIR}/b.chemicals.tsv.gz", make_data_file("1:b 7:b")
    )

    assert load_daily(loader, 2019, 2).files == 2

    valid_rows = [
        (1, "C", "i", "k\nz"),
        (2, 'a"\r\n\n9\tb', "i\n", "k"),
        (7, "b", "InChI=b", "KEY"),
    ]
    assert to_multiset(loader.store.read()) == to_multiset(
        [*valid_rows, (4, "C", "i", "k"), (5, "C", "i", "k")]
    )
    assert quarantine(loader) == to_multiset(
        (path, n, "torn_record", t) for n, t in zip([4, 7], unterminated)
    )


def test_short_zero_padding_is_ignored(loader):
    for padding in (1, 2, 3, 4):
        write_file(
            loader.feed.root,
            f"{DAY_DIR}/long{padding}.chemicals.tsv.gz",
            LONG_FILE + bytes(padding),
        )
        short_file = make_data_file(f"{9000 + padding}:short")
        write_file(
            loader.feed.root,
            f"{DAY_DIR}/short{padding}.chemicals.tsv.gz",
            short_file + bytes(padding),
        )
    report = load_daily(replace(loader, strict=True), 2019, 2)
    assert (report.files, report.final_count) == (8, 5004)


def test_parse_deliveries_keeps_duplicates_and_numbers_records(spark, loader, tmp_path):
    write_file(
        tmp_path / "in",
        "a",
        gzip_lines(HEADER, '1\t"C\nC"\t\t', "X\t\t\t", "1\tC\t\t", '2\t\t\t"k'),
    )
    feed = FileFeed(spark, str(tmp_path / "in"))
    output_table = VersionedTable(spark, f"{tmp_path}/out")
    with pytest.raises(StrictLoadError):
        parse_deliveries(feed, output_table, loader.journal, strict=True)
    assert output_table.latest().number == 0

    assert parse_deliveries(feed, output_table, loader.journal).rejected_rows == 2
    assert [row[:4] for row in sorted(output_table.read().collect())] == [
        ("a", 1, 1, "C\nC"),
        ("a", 3, 1, "C"),
    ]


def test_header_names_can_be_configured(loader):
    header = HEADER.replace("Compound ID", "Registry No")
    write_file(
        loader.feed.root,
        f"{DAY_DIR}/a.chemicals.tsv.gz",
        gzip_lines(header, "7\tx\ti\tk"),
    )
    feed = replace(loader.feed, file_format=FileFormat(chem_id="Registry No"))
    load_daily(replace(loader, feed=feed), 2019, 2)
    assert summarize_store(loader.store) == "7:x"


def test_missing_file_listed_in_manifest_is_reported_or_fails_strict_load(loader):
    manifest = b"/2019/02/01/gone.chemicals.tsv.gz\n/2018/12/31/e.chemicals.tsv.gz\n"
    write_file(loader.feed.root, f"{DAY_DIR}/newfiles.txt", manifest)
    with pytest.raises(StrictLoadError, match=r"gone.chemicals.tsv.gz \(absent\)"):
        load_daily(replace(loader, strict=True), 2019, 2, 1)
    assert summarize_store(loader.store) == ""

    assert load_daily(loader, 2019, 2, 1).absent_files == 1
    assert summarize_store(loader.store) == "4:e1 5:e2"
    assert quarantine(loader) == to_multiset(
        [(f"{DAY_DIR}/gone.chemicals.tsv.gz", None, "absent", None)]
    )


def test_bad_line_fails_strict_load(loader):
    write_file(
        loader.feed.root,
        f"{DAY_DIR}/a.chemicals.tsv.gz",
        make_data_file("1:good X2:bad"),
    )
    with pytest.raises(StrictLoadError, match=r"a.chemicals.tsv.gz:3 \(bad_id\)"):
        load_daily(replace(loader, strict=True), 2019, 2)
    assert summarize_store(loader.store) == ""


def test_load_deliveries_skips_bad_files_entirely(spark, loader, tmp_path):
    for name, content in {
        **BAD_FILES,
        "b": make_data_file("1:b 2:b"),
        "a/z": make_data_file("2:a"),
    }.items():
        write_file(tmp_path / "in", name, content)
    loader = replace(
        loader, feed=FileFeed(spark, str(tmp_path / "in"), skip_bad_files=True)
    )
    with pytest.raises(StrictLoadError):
        load_deliveries(replace(loader, strict=True))
    assert summarize_store(loader.store) == ""

    report = load_deliveries(
        loader, spark.createDataFrame([("gone",), ("b",)], ["file_path"])
    )
    assert summarize_store(loader.store) == "1:b 2:a"
    assert (report.files, report.bad_files, report.compounds) == (2, 7, 2)
    reasons = dict.fromkeys(BAD_FILES, "unreadable") | {"column missing": "bad_header"}
    reasons["gone"] = "missing"
    assert quarantine(loader) == to_multiset(
        (path, None, reason, None) for path, reason in reasons.items()
    )


def test_recovery_keeps_latest_valid_row_and_completes_daily_load(spark, loader):
    corrupt_df = spark.createDataFrame(
        [
            (10, 1, "replaced", "i", "k"),
            (11, 7, "old", "i", "k"),
            (15, 7, "new", "i", "k"),
            (16, 7, "unsound", "i", "K" * 28),
            (17, None, "keyless", "i", "k"),
        ],
        SCHEMAS["unkeyed_structures"],
    )
    report = recover(loader, corrupt_df, date(2019, 1, 24))
    assert summarize_store(loader.store) == "1:a1 2:a2 3:b2 7:new"
    assert (report.count_before, report.new_compounds, report.final_count) == (5, 2, 4)
    reasons_df = loader.journal.quarantine().select("line_no", "reason")
    assert to_multiset(reasons_df) == to_multiset(
        [(16, "key_too_long"), (17, "missing_id")]
    )

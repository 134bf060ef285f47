"""Tests for listing and fetching files from the publisher's server, using a fake FTP client."""

import ftplib
import hashlib
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from molharbor import (
    DatabaseStore,
    Journal,
    Location,
    fetch_files,
    open_database,
    sync_database,
)
from molharbor.sources.listing import list_feed
from molharbor.sources.locations import FolderTree
from tests.feeds import (
    DATA_FILES,
    TEXT_FILES,
    FakeFtp,
    summarize_store,
    write_file,
    write_feed,
)
from tests.support import to_multiset

NOTES_PATH = "backfile/1970/notes.txt"
ALL_ATTEMPTS = 99


@pytest.fixture
def server(tmp_path):
    write_feed(tmp_path / "home" / "pub")

    def make_location(**ftp_options):
        client_factory = partial(FakeFtp, tmp_path / "home", **ftp_options)
        return Location(
            "ftp://feed.example/pub", FakeFtp.USER, FakeFtp.PASSWORD, client_factory
        )

    return make_location


def list_relative_file_paths(folder):
    return {
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    }


def create_file_paths_df(spark, *paths):
    return spark.createDataFrame([(path,) for path in paths], "file_path string")


@pytest.mark.parametrize("has_mlsd", [True, False])
def test_full_listing_includes_all_files_and_manifest_text(spark, server, has_mlsd):
    listing_df = list_feed(spark, server(has_mlsd=has_mlsd))
    expected = dict.fromkeys(DATA_FILES) | TEXT_FILES | {NOTES_PATH: None}
    assert to_multiset(listing_df.select("file_path", "manifest_text")) == to_multiset(
        expected.items()
    )
    assert to_multiset(
        listing_df.selectExpr("unix_seconds(landed_at)").distinct()
    ) == to_multiset([(1548471845,)])


def test_large_tree_is_listed_in_multiple_passes(spark, server, monkeypatch):
    monkeypatch.setattr("molharbor.sources.listing.FOLDERS_PER_TASK", 1)
    assert to_multiset(list_feed(spark, server()).select("file_path")) == to_multiset(
        zip(DATA_FILES | TEXT_FILES)
    )


def test_daily_listing_includes_files_referenced_by_manifest(spark, server):
    listing_df = list_feed(
        spark, server(), ["frontfile/2019/01/26", "frontfile/2019/01/27"]
    )
    assert sorted(
        row.file_path.removeprefix("frontfile/") for row in listing_df.collect()
    ) == [
        "2018/12/31/e.chemicals.tsv.gz",
        "2019/01/26/d.chemicals.tsv.gz",
        "2019/01/26/d_supp.chemicals.tsv.gz",
        "2019/01/26/newfiles.txt",
    ]


def test_failed_login_raises_instead_of_returning_empty_feed(spark, server):
    assert FakeFtp.PASSWORD not in repr(server())
    with pytest.raises(ftplib.error_perm):
        list_feed(spark, replace(server(), password="wrong"))


def test_task_limit_caps_server_connections(server):
    locations = [server(), replace(server(), connections=2), Location("/mnt/feed")]
    assert [location.task_limit(8000) for location in locations] == [8, 2, 8000]


def test_restart_skips_already_fetched_files(spark, server, tmp_path):
    landing_dir = tmp_path / "landing"
    files_df = create_file_paths_df(spark, NOTES_PATH, NOTES_PATH, "gone")
    expected = [
        (NOTES_PATH, "fetched", 8, hashlib.sha256(b"not data").hexdigest()),
        ("gone", "missing", None, None),
    ]
    assert to_multiset(
        fetch_files(files_df, server(), str(landing_dir))
    ) == to_multiset(expected)
    failing_server = server(broken_attempts=ALL_ATTEMPTS)
    assert to_multiset(
        fetch_files(files_df, failing_server, str(landing_dir))
    ) == to_multiset(expected)
    assert list_relative_file_paths(landing_dir) == {NOTES_PATH}


def test_partially_uploaded_file_is_refetched(spark, server, tmp_path):
    write_file(tmp_path / "landing", NOTES_PATH, b"not")
    fetch_files(
        create_file_paths_df(spark, NOTES_PATH), server(), str(tmp_path / "landing")
    )
    assert (tmp_path / "landing" / NOTES_PATH).read_bytes() == b"not data"


def test_failed_transfer_leaves_no_partial_file(spark, server, tmp_path):
    failing_server = server(broken_attempts=ALL_ATTEMPTS)
    with pytest.raises((PySparkException, Py4JJavaError), match="426"):
        fetch_files(
            create_file_paths_df(spark, NOTES_PATH),
            failing_server,
            str(tmp_path / "landing"),
        )
    assert list_relative_file_paths(tmp_path / "landing") == set()


def test_task_retry_completes_interrupted_transfers(spark, server, tmp_path):
    landing_dir = tmp_path / "landing"
    fetched_df = fetch_files(
        create_file_paths_df(spark, *DATA_FILES),
        server(broken_attempts=1),
        str(landing_dir),
    )
    source_contents = {
        path: (tmp_path / "home" / "pub" / path).read_bytes() for path in DATA_FILES
    }
    assert {
        path: (landing_dir / path).read_bytes()
        for path in list_relative_file_paths(landing_dir)
    } == source_contents
    assert to_multiset(fetched_df.select("file_path", "sha256")) == to_multiset(
        (path, hashlib.sha256(content).hexdigest())
        for path, content in source_contents.items()
    )


@pytest.mark.parametrize("path", ["../outside", "/outside", "a/../../outside"])
def test_path_traversal_is_rejected(tmp_path, path):
    write_file(tmp_path, "outside", b"private")
    with pytest.raises(ValueError):
        FolderTree(str(tmp_path / "tree")).find_file(path)


def test_scheduled_sync_fetches_only_current_and_backlog_files(spark, server, tmp_path):
    store = DatabaseStore(
        open_database(spark, "derby", str(tmp_path / "db"), connections=2)
    )
    journal = Journal(spark, str(tmp_path / "journal"))
    journal.save_backlog([date(2019, 1, 23), date(2019, 1, 24)])

    report = sync_database(
        server(), str(tmp_path / "landing"), store, journal, date(2019, 1, 26)
    )

    assert summarize_store(store) == "1:d1 2:a2 3:b2 4:d2 5:e2"
    assert (report.files, report.new_compounds, journal.backlog()) == (
        4,
        5,
        [date(2019, 1, 23)],
    )
    assert {
        path.rpartition("/")[2][0]
        for path in list_relative_file_paths(tmp_path / "landing")
    } == set("abde")

"""Tests for the command-line interface."""

import json

from molharbor import VersionedTable, open_database
from molharbor.cli import main
from tests.feeds import summarize_store
from tests.support import to_multiset


def location_args(loader):
    store_path = loader.store.table.path
    journal_path = loader.journal.path
    return [
        "--feed",
        loader.feed.root,
        "--store",
        store_path,
        "--journal",
        journal_path,
    ]


def test_load_and_link(spark, loader, tmp_path, capsys):
    assert (
        main(["load", *location_args(loader), "--backfill", "--start-year", "1970"])
        == 0
    )
    landing_args = ["--landing", str(tmp_path / "landing")]
    assert (
        main(
            [
                "load",
                *location_args(loader),
                *landing_args,
                "--as-of",
                "2019-01-24",
                "--policy=keep",
            ]
        )
        == 0
    )
    assert summarize_store(loader.store) == "1:a1 2:h1 3:h2 4:i2"

    compounds_path = str(tmp_path / "compounds")
    links_path = str(tmp_path / "links")
    spark.createDataFrame([("x", "InChI=h1/t1")], ["code", "inchi"]).write.parquet(
        compounds_path
    )
    table_args = [
        "--store",
        loader.store.table.path,
        "--compounds",
        compounds_path,
        "--output",
        links_path,
    ]
    assert main(["link", *table_args, "--id-column", "code"]) == 0
    assert to_multiset(VersionedTable(spark, links_path).read()) == to_multiset(
        [("x", 2, "no_stereo")]
    )

    backfill_report, daily_report, link_report = map(
        json.loads, capsys.readouterr().out.splitlines()
    )
    assert (
        backfill_report["final_count"],
        daily_report["new_compounds"],
        link_report,
    ) == (3, 1, {"links": 1})


def test_load_and_link_with_database_tables(spark, loader, tmp_path):
    db_path = str(tmp_path / "chem.sqlite")
    links_path = str(tmp_path / "links")
    store_args = ["--db-kind", "sqlite", "--db-name", db_path, "--store", "patented"]
    feed_args = ["--feed", loader.feed.root, "--journal", loader.journal.path]
    assert main(["load", *store_args, *feed_args, "--year", "2018"]) == 0

    compounds_df = spark.createDataFrame([(7, "InChI=e2")], ["compound_id", "inchi"])
    open_database(spark, "sqlite", db_path).append(compounds_df, "mine")
    assert (
        main(["link", *store_args, "--compounds", "mine", "--output", links_path]) == 0
    )
    assert to_multiset(VersionedTable(spark, links_path).read()) == to_multiset(
        [(7, 5, "exact")]
    )


def test_invalid_load_arguments_exit_with_error_message(loader, capsys):
    assert main(["load", *location_args(loader), "--month", "1"]) == 1
    assert "needs its year" in capsys.readouterr().err

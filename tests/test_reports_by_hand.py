"""Tests each report against hand-computed results for a small synthetic feed.

1 January has two files. 2 January arrived late; its manifest references one of its own files and
the file from 31 December. 3 January is missing, and 4 January has only an empty manifest.
"""

import re
from datetime import date, datetime, timezone

import pytest

from molharbor import TableFeed, VersionedTable
from molharbor.operators import audit
from molharbor.operators.sizing import checkpoint_and_measure
from molharbor.plans import (
    curation,
    dedup,
    feed,
    files,
    linking,
    loads,
    quality,
    streams,
)
from molharbor.sources.tables import read_tables
from tests import awkward
from tests.feeds import HEADER
from tests.support import to_multiset, get_physical_plan

DEC_31, JAN_1, JAN_2, JAN_3, JAN_4 = (date.fromordinal(737_059 + n) for n in range(5))
OLD_FILE = "frontfile/2018/12/31/old.chemicals.tsv.gz"
ONE, TWO = (f"frontfile/2019/01/01/{name}.chemicals.tsv.gz" for name in ("a", "b"))
LATE, SUPP, GONE = (
    f"frontfile/2019/01/02/{name}.chemicals.tsv.gz" for name in ("c", "supp", "gone")
)
DEEP = "frontfile/2019/01/01/redo/x.tsv.gz"
UNDATED = "backfile/misc/y.tsv.gz"
MANIFEST, EMPTY = (f"frontfile/2019/01/0{day}/newfiles.txt" for day in (2, 4))
Y2000 = "backfile/2000/a.tsv.gz"
Y2010 = "backfile/2010_b/a.tsv.gz"
KEY = "A" * 14 + "-" + "B" * 10 + "-N"
LONG = "K" * 28


def noon_utc(day):
    return datetime(day.year, day.month, day.day, 12, tzinfo=timezone.utc)


TABLES = {
    "feed_files": [
        *(
            (path, noon_utc(DEC_31))
            for path in (OLD_FILE, ONE, TWO, SUPP, Y2000, Y2010)
        ),
        (LATE, noon_utc(JAN_4)),
        (
            MANIFEST,
            noon_utc(JAN_2),
            "\n".join(path[9:] for path in (LATE, SUPP, GONE, OLD_FILE, LATE)),
        ),
        (EMPTY, noon_utc(JAN_4), ""),
    ],
    "daily_rows": [
        (OLD_FILE, 1, 5, "s", "E", None, "P1"),
        (ONE, 1, 2, "s", "A/t1", None, "P2"),
        (ONE, 2, 2, "t", "A/t1", None, "P2"),
        (TWO, 1, None, "s", "E", None, "P2"),
        (LATE, 1, 2, None, "B", None, "P3"),
        (SUPP, 1, 6, "s", "F", None, None),
        (DEEP, 1, 7, "s", "G", None, "p4 "),
    ],
    "archive_rows": [
        (Y2000, 1, 1, "s", "A", KEY, "P0"),
        (Y2000, 2, 3, "s", "B", None, "P0"),
        (Y2010, 1, 3, "t", "B", None, "P0"),
        (Y2010, 2, 8, "s", "", LONG, "P0"),
        (UNDATED, 1, 9, "s", "H", None, "P5"),
    ],
    "structures": [
        (1, "s", "A", KEY),
        (2, "s", "B", KEY),
        (3, "t", "B", None),
        (4, "s", "C/t1", "k"),
    ],
    "unkeyed_structures": [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, None, "c"),
        (4, None, "d", None, LONG),
    ],
    "house_compounds": [
        (10, "A/t1", "x", noon_utc(DEC_31)),
        (11, "B", "x", noon_utc(DEC_31)),
        (11, "B", "y", None),
        (12, "C/t2", "y", noon_utc(DEC_31)),
        (13, "G", None, noon_utc(JAN_2)),
        (14, "H", None, noon_utc(JAN_2)),
        (15, "F", None, None),
    ],
    "charged_compounds": [(20, "C/p+1/t1"), (21, "A")],
    "patent_dates": [
        (1, "P2", JAN_3),
        (2, "P2", DEC_31),
        (3, " P4", DEC_31),
        (4, "P5", JAN_4),
    ],
    "raw_lines": [
        ("a", 0, HEADER),
        ("a", 1, "1\tC\ti\t"),
        ("a", 2, "1\tC"),
        ("b", 5, "SMILES"),
    ],
    "backlog_lines": [(1, "frontfile/2019/01/03"), (2, "frontfile/2019/01/02")],
    "load_requests": [
        (1, JAN_1),
        (2, JAN_1, True, 1),
        (3, JAN_1, False, None, None, None, 2005),
    ],
}

LINK_PERIODS = [
    (10, 1, "no_stereo", None, JAN_1),
    (10, 2, "exact", JAN_1, JAN_2),
    (10, 1, "no_stereo", JAN_2, None),
    (11, 2, "exact", None, JAN_1),
    (11, 2, "exact", JAN_2, None),
    (11, 3, "exact", None, None),
]
LINKS = [(10, 1, "no_stereo"), (11, 2, "exact"), (11, 3, "exact")]

EXPECTED = {
    feed.feed_catalog: [
        (path, *path.rsplit("/", 1), *metadata)
        for path, *metadata in [
            (OLD_FILE, DEC_31, None, "daily", 1),
            (ONE, JAN_1, None, "daily", 2),
            (TWO, JAN_1, None, "daily", 1),
            (LATE, JAN_2, None, "daily", 1),
            (SUPP, JAN_2, None, "daily", 1),
            (MANIFEST, JAN_2, None, "manifest", 0),
            (EMPTY, JAN_4, None, "manifest", 0),
            (Y2000, None, 2000, "archive", 2),
            (Y2010, None, 2010, "archive", 2),
        ]
    ],
    feed.resolve_daily_files: [
        (DEC_31, OLD_FILE, 1, "listing", 1),
        (JAN_1, ONE, 1, "listing", 2),
        (JAN_1, TWO, 2, "listing", 1),
        (JAN_2, LATE, 1, "manifest", 1),
        (JAN_2, OLD_FILE, 2, "manifest", 1),
    ],
    feed.manifest_audit: [
        (JAN_2, 1, LATE, "selected"),
        (JAN_2, 2, SUPP, "supplement"),
        (JAN_2, 3, GONE, "absent"),
        (JAN_2, 4, OLD_FILE, "selected"),
        (JAN_2, 5, LATE, "repeated"),
    ],
    feed.plan_load_requests: [
        (1, "today", 1, 2, 3),
        (2, "invalid", 0, 0, 0),
        (3, "backfill", 1, 1, 2),
    ],
    feed.missing_and_late_days: [
        (JAN_2, "late", 2, True),
        (JAN_3, "missing", None, True),
    ],
    feed.backlog_carry_over: [
        (date(2019, 3, 15), 1, True, 0),
        (JAN_3, 2, True, 0),
        (JAN_2, 3, False, 2),
    ],
    feed.last_file_per_directory: [
        (DEC_31, OLD_FILE[:20], OLD_FILE, 0, 0),
        (JAN_1, TWO[:20], TWO, 1, 1),
        (JAN_2, LATE[:20], LATE, 0, 0),
        (JAN_2, OLD_FILE[:20], OLD_FILE, 0, 0),
    ],
    feed.unloaded_compounds: [(6, 1, 1, SUPP), (7, 1, 1, DEEP)],
    files.parse_raw_lines: [("a", 1, 1, "C", "i", None)],
    files.quarantine_raw_lines: [("a", 2, "field_count", "1\tC")],
    files.header_drift: [
        (HEADER.replace("\t", "|"), "", 1, 2, "a"),
        ("SMILES", "Compound ID|Standard InChi|Standard InChiKey", 1, 0, "b"),
    ],
    quality.constraint_violations: [
        (1, "duplicate_id", 1, 2),
        (2, "duplicate_id", 1, 2),
        (3, "null_id", None, None),
        (4, "null_id", None, None),
        (4, "key_too_long", None, None),
    ],
    quality.conflicting_ids: [(2, 3, 2, "A/t1", False)],
    quality.inchikey_consistency: [
        (1, "key_shared", KEY),
        (2, "key_shared", KEY),
        (3, "missing_key", None),
        (4, "malformed_key", "k"),
    ],
    quality.structure_column_profile: [
        ("structures", "smiles", 4, 0, 0, 2, 1),
        ("structures", "std_inchi", 4, 0, 0, 3, 4),
        ("structures", "std_inchikey", 4, 1, 0, 2, 27),
        ("daily_rows", "smiles", 7, 1, 0, 2, 1),
        ("daily_rows", "std_inchi", 7, 0, 0, 5, 4),
        ("daily_rows", "std_inchikey", 7, 7, 0, 0, None),
        ("archive_rows", "smiles", 5, 0, 0, 2, 1),
        ("archive_rows", "std_inchi", 5, 0, 1, 4, 1),
        ("archive_rows", "std_inchikey", 5, 3, 0, 2, 28),
    ],
    dedup.dedup_within_files: [
        (path, chem_id, 1, *structure_fields, 2 if path == ONE else 1)
        for path, line_no, chem_id, *structure_fields, _ in TABLES["daily_rows"]
        if line_no == 1
    ],
    dedup.dedup_composite_key: [
        (
            patent,
            chem_id,
            path,
            line_no,
            *structure_fields,
            1 + ((patent, chem_id) in [("P0", 3), ("P2", 2)]),
        )
        for path, line_no, chem_id, *structure_fields, patent in TABLES["archive_rows"]
        + TABLES["daily_rows"]
        if structure_fields[0] != "t"
    ],
    dedup.dedup_table_keep_last: [
        (2, 1, "b", None, None),
        (3, None, "c", None, None),
        (4, None, "d", None, LONG),
    ],
    dedup.dedup_table_keep_first: [
        (1, 1, "a", None, None, 1),
        (3, None, "c", None, None, 1),
    ],
    loads.daily_load_audit: [
        (DEC_31, OLD_FILE, 1, 1, 5),
        (JAN_1, f"{ONE}, {TWO}", 1, 0, 5),
        (JAN_2, f"{OLD_FILE}, {LATE}", 2, 0, 5),
        (JAN_4, "", 0, 0, 5),
    ],
    loads.backfill_audit: [("2000", 2, 0, 2, 2, 0, 4), ("2010_b", 2, 1, 1, 1, 0, 4)],
    loads.load_change_set: [(2, "update", True, True), (5, "insert", False, False)],
    loads.structure_history: [
        (5, DEC_31, None, "s", "E", None),
        (2, JAN_1, JAN_2, "s", "A/t1", None),
        (2, JAN_2, None, None, "B", None),
    ],
    loads.batch_versus_daily_winners: [(2, JAN_1, JAN_2, True, True, False)],
    loads.reconcile_store_with_archive: [
        (2, "store_only", "B", None),
        (4, "store_only", "C/t1", None),
    ],
    loads.replay_daily_schedule: [
        (1, "s", "A", KEY, None, None),
        (2, None, "B", None, JAN_2, JAN_4),
        (3, "t", "B", None, None, None),
        (4, "s", "C/t1", "k", None, None),
        (5, "s", "E", None, JAN_2, JAN_4),
    ],
    linking.link_compounds_tiered: LINKS + LINKS[1:],
    linking.link_compounds_exact: [(11, 2), (11, 3)] * 2,
    linking.unmatched_compounds: [
        (10, "A/t1", "A", 1),
        (12, "C/t2", "C", 0),
        *(
            (compound_id, inchi, inchi, 0)
            for compound_id, inchi in zip((13, 14, 15), "GHF")
        ),
    ],
    linking.link_stereoisomers: [(12, 4, "C/t1")],
    linking.link_same_skeleton: [
        (12, "C/t2", 4, "C/t1", True, False, False, "stereoisomer")
    ],
    linking.link_charged_forms: [
        (20, "C/p+1/t1", 4, "C/t1", False, True, False, "charge_or_isotope"),
    ],
    linking.link_coverage_by_set: [
        ("x", 2, 1, 1, 0, 1, 1.0),
        ("y", 2, 1, 0, 1, 1, 0.5),
        (None, 3, 0, 0, 3, 0, 0.0),
    ],
    linking.compound_set_overlap: [("x", "y", 2, 2 / 3)],
    linking.link_changes_after_load: [
        (10, 1, "no_stereo", None),
        (10, 2, None, "exact"),
        (11, 2, "exact", None),
        (13, 7, None, "exact"),
        (15, 6, None, "exact"),
    ],
    linking.link_history: LINK_PERIODS,
    linking.first_patent_sighting: [
        (10, "A/t1", 2019, ONE, "P2", 1),
        (11, "B", 2000, Y2000, "P0", 2),
        (13, "G", 2019, DEEP, "p4 ", 1),
        (15, "F", 2019, SUPP, None, 0),
    ],
    linking.novelty_at_registration: [
        (10, DEC_31, JAN_1, "published_later"),
        (11, DEC_31, date(2000, 1, 1), "known"),
        (12, DEC_31, None, "unpublished"),
        (13, JAN_2, JAN_1, "known"),
        (14, JAN_2, None, "seen_undated"),
        (15, None, JAN_2, "undated"),
    ],
    linking.novelty_by_patent_date: [
        (10, DEC_31, DEC_31, "known"),
        (11, DEC_31, date(2000, 1, 1), "known"),
        (12, DEC_31, None, "unpublished"),
        (13, JAN_2, DEC_31, "known"),
        (14, JAN_2, JAN_4, "published_later"),
        (15, None, JAN_2, "undated"),
    ],
    linking.patents_citing_sets: [
        ("P0", "x", 1, 2, 0.5),
        ("P0", "y", 1, 2, 0.5),
        ("P2", "x", 1, 2, 0.5),
        ("P3", "x", 1, 1, 1.0),
        ("P3", "y", 1, 1, 1.0),
    ],
    curation.shared_inchi_ids: [(2, 2, 2, 2), (3, 2, 2, 2)],
    curation.stereo_families: [("C", 1, 1, 0, None)],
    streams.stream_late_day_ledger: [
        (DEC_31, 1, 0, 0, 0),
        (JAN_1, 3, 1, 0, 0),
        (JAN_2, 2, 0, 1, 2),
    ],
    streams.stream_new_compounds: [
        (5, OLD_FILE, 1, "E"),
        (6, SUPP, 1, "F"),
        (7, DEEP, 1, "G"),
    ],
    streams.stream_patent_alerts: [
        (10, 2, JAN_1, JAN_1, 2),
        (11, 2, JAN_2, JAN_2, 1),
        (15, 6, JAN_2, JAN_2, 1),
    ],
    streams.stream_link_registrations: LINKS,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("by hand"), TABLES)


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_matches_expected_rows(spark, folder, report):
    assert to_multiset(report(spark, folder)) == to_multiset(EXPECTED[report])


def test_work_list_path_filters_are_pushed_down_across_years(spark, folder):
    tables = read_tables(spark, folder, "feed_files", "daily_rows", "backlog_lines")
    for df in (
        loads.load_change_set(spark, folder),
        audit.audit_backlog(*tables, JAN_2),
    ):
        pushed_filters = " ".join(
            re.findall("PushedFilters: .*", get_physical_plan(df))
        )
        assert all(
            f"GreaterThanOrEqual(file_path,{path})" in pushed_filters
            for path in (OLD_FILE, LATE)
        )


def test_table_feed_is_scanned_once_for_rows_and_rejects(spark, folder):
    listing_df, daily_df = read_tables(spark, folder, "feed_files", "daily_rows")
    selected_files_df = listing_df.select("file_path").where(
        listing_df.file_path.isin(OLD_FILE, TWO)
    )
    with TableFeed(listing_df, daily_df).open(
        checkpoint_and_measure(selected_files_df)
    ) as content:
        assert (content.rows.count(), content.rejects.count()) == (1, 1)
        assert "daily_rows" not in get_physical_plan(content.rows) + get_physical_plan(
            content.rejects
        )


def test_link_history_updates_incrementally_and_rebuilds_on_late_data(spark, tmp_path):
    history = VersionedTable(spark, str(tmp_path / "history"))

    def update_history(name, unlisted=(), unreadable=()):
        listing = [
            row for row in TABLES["feed_files"] if not row[0].startswith(unlisted)
        ]
        rows = [row for row in TABLES["daily_rows"] if row[0] not in unreadable]
        tables = TABLES | {"feed_files": listing, "daily_rows": rows}
        data_dir = awkward.write_tables(tmp_path / name, tables)
        return to_multiset(linking.link_history(spark, data_dir, history.path))

    assert update_history("gap", unlisted=ONE[:20]) == to_multiset(
        (*link, None, None) for link in LINKS
    )
    assert len(update_history("first days", unlisted=LATE[:20])) == 4
    assert update_history("later days", unreadable=[ONE]) == to_multiset(LINK_PERIODS)
    assert (update_history("again"), history.latest().number) == (
        to_multiset(LINK_PERIODS),
        3,
    )

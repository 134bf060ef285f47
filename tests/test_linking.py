"""Tests for two-tier compound linking: exact match, then stereo-free fallback."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from molharbor import link_compounds
from molharbor.operators import link_reports
from tests.support import to_multiset, get_physical_plan

ETHANOL = "InChI=1S/C2H6O/c1-2-3/h3H,2H2,1H3"
ALANINE = "InChI=1S/C3H7NO2/c1-2(4)3(5)6/h2H,4H2,1H3,(H,5,6)"
BUTENE = "InChI=1S/C4H8/c1-3-4-2/h3-4H,1-2H3"
LACTIC_ACID = "InChI=1S/C3H6O3/c1-2(4)3(5)6/h2,4H,1H3,(H,5,6)"

STORED_INCHIS = {
    1: ETHANOL,
    2: ALANINE,
    3: f"{ALANINE}/t2-/m0/s1",
    4: BUTENE,
    5: BUTENE,
    6: f"{LACTIC_ACID}/t2-/m0/s1",
    7: None,
}

# User compound ID -> (input InChIs, expected exact links, expected stereo-free links).
CASES = {
    "flat on both sides": ([ETHANOL], [1], []),
    "exact match hides the flat record": ([f"{ALANINE}/t2-/m0/s1"], [3], []),
    "other isomer finds only the flat record": ([f"{ALANINE}/t2-/m1/s1"], [], [2]),
    "records sharing an InChI each pair": ([f"{BUTENE}/b4-3+"], [], [4, 5]),
    "the stored side is not cut": ([LACTIC_ACID], [], []),
    "null matches nothing": ([None], [], []),
    "one exact match closes the second tier": (
        [ETHANOL, f"{ALANINE}/t2-/m1/s1"],
        [1],
        [],
    ),
    "isotopes go with the stereo layer": ([f"{ALANINE}/t2-/m0/s1/i1+1"], [], [2]),
    "isotopes alone stay": ([f"{ETHANOL}/i1+1"], [], []),
    "repeated rows repeat": ([ETHANOL, ETHANOL], [1, 1], []),
    "case and spaces matter": ([ETHANOL.lower(), f"{ETHANOL} "], [], []),
    None: ([ETHANOL], [1], [1]),
}
EXPECTED_EXACT_LINKS = [
    (name, chem_id, "exact") for name, case in CASES.items() for chem_id in case[1]
]
EXPECTED_NO_STEREO_LINKS = [
    (name, chem_id, "no_stereo") for name, case in CASES.items() for chem_id in case[2]
]


@pytest.fixture(scope="module")
def compounds(spark):
    rows = [(name, inchi) for name, case in CASES.items() for inchi in case[0]]
    return spark.createDataFrame(rows, "name string, structure string")


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(
        list(STORED_INCHIS.items()), "chem_id long, std_inchi string"
    )


def test_links_exact_and_stereo_free_matches(compounds, stored):
    links_df = link_compounds(compounds, stored, "name", "structure")
    assert links_df.columns == ["name", "chem_id", "match_type"]
    assert to_multiset(links_df) == to_multiset(
        EXPECTED_EXACT_LINKS + EXPECTED_NO_STEREO_LINKS
    )


def test_stereo_free_fallback_can_be_disabled(compounds, stored):
    assert to_multiset(
        link_compounds(compounds, stored, "name", "structure", False)
    ) == to_multiset(EXPECTED_EXACT_LINKS)


def test_links_small_compound_set_to_large_store(
    spark, settings, compounds, stored, tmp_path
):
    filler_df = spark.range(100, 5000).selectExpr("id", "md5(string(id))")
    compounds.coalesce(1).write.parquet(str(tmp_path / "compounds"))
    stored.union(filler_df).write.parquet(str(tmp_path / "stored"))
    tables = [
        spark.read.parquet(str(tmp_path / name)) for name in ("compounds", "stored")
    ]
    with settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert to_multiset(link_compounds(*tables, "name", "structure")) == to_multiset(
            EXPECTED_EXACT_LINKS + EXPECTED_NO_STEREO_LINKS
        )


def run_near_miss_report(report_fn, stored_df, inchis, *columns):
    """Run a near-miss report on the InChIs and return its rows as a multiset.

    Each InChI gets its own compound ID. ID -1 also has every InChI, plus one that matches exactly.
    """
    rows = [*enumerate(inchis), (-1, BUTENE), *((-1, inchi) for inchi in inchis)]
    compounds_df = stored_df.sparkSession.createDataFrame(
        rows, "compound_id long, inchi string"
    )
    return to_multiset(
        report_fn(compounds_df, stored_df).select("inchi", "chem_id", *columns)
    )


def test_skeleton_links_flag_differing_inchi_layers(spark, stored):
    isotopic_inchi = "InChI=1S/CH4O/c1-2/h2H,1H3/i1DT"
    cases = [
        (f"{ETHANOL}/i1+1", 1, False, False, True, "charge_or_isotope"),
        (f"{LACTIC_ACID}/p-1", 6, True, True, False, "charge_or_isotope"),
        (f"{LACTIC_ACID}/p-1/t2-/m0/s1", 6, False, True, False, "charge_or_isotope"),
        (f"{LACTIC_ACID}/t2-/m1/s1", 6, True, False, False, "stereoisomer"),
        (f"{LACTIC_ACID}/t2-/m0/s1/i1+1", 6, False, False, True, "charge_or_isotope"),
        (
            f"{LACTIC_ACID}/t2-/m0/s1/i1D/t1-",
            6,
            False,
            False,
            True,
            "charge_or_isotope",
        ),
        (f"\t{LACTIC_ACID}/t2-/m0/s1 ", 6, False, False, False, "identical"),
        (f"{isotopic_inchi}/t1-/m1/s1", 8, True, False, False, "stereoisomer"),
    ]
    extra_df = spark.createDataFrame(
        [(8, f"{isotopic_inchi}/t1-/m0/s1"), (9, "  ")], stored.schema
    )
    columns = "stereo_differs", "charge_differs", "isotope_differs", "relation"
    inchis = [" ", *(case[0] for case in cases)]
    actual = run_near_miss_report(
        link_reports.skeleton_links, stored.union(extra_df), inchis, *columns
    )
    assert actual == to_multiset(cases)


def test_misspelt_inchis_are_matched_in_both_tiers(spark, stored):
    cases = [
        (f"\u00a0{ETHANOL} ", 1, "spaces", "exact"),
        (ETHANOL.removeprefix("InChI="), 1, "prefix", "exact"),
        (ETHANOL.lower(), 1, "case", "exact"),
        (f"{ALANINE}/t2-/m0/s1".lower(), 3, "case", "exact"),
        (f" {ALANINE}/t2-/m1/s1", 2, "spaces", "no_stereo"),
        (f"{ALANINE}/t2-/m1/s1".removeprefix("InChI="), 2, "prefix", "no_stereo"),
        (f"{ALANINE}/t2-/m1/s1".upper(), 2, "case", "no_stereo"),
        ("inchi=1s/brclfp/c1-4(2)3/t4-/m0/s1", 8, "case", "no_stereo"),
    ]
    extra_df = spark.createDataFrame([(8, "InChI=1S/BrClFP/c1-4(2)3")], stored.schema)
    inchis = [case[0] for case in cases]
    columns = ("difference", "match_type")
    actual = run_near_miss_report(
        link_reports.misspelt_links, stored.union(extra_df), inchis, *columns
    )
    assert actual == to_multiset(cases)


def test_set_overlaps_generates_all_pairs_for_skewed_structure(spark, stored):
    compounds_df = spark.range(200).selectExpr(
        "id compound_id", "string(id) compound_set"
    )
    overlaps_df = link_reports.set_overlaps(
        compounds_df.withColumn("inchi", F.lit(BUTENE)), stored
    )
    pairs = combinations(sorted(map(str, range(200))), 2)
    assert to_multiset(overlaps_df) == to_multiset((*pair, 2, 1.0) for pair in pairs)
    assert "hashpartitioning(start" in get_physical_plan(overlaps_df)

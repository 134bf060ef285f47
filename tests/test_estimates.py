"""Compare estimates and models with exact results computed locally."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from molharbor import VersionedTable
from molharbor.operators import bloom, sketches, volume
from molharbor.plans import estimates
from tests.support import to_multiset, read_table_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(true_count, rel_tolerance):
    return pytest.approx(true_count, rel=rel_tolerance, abs=2)


def rows_by_day(data_dir):
    daily_rows = defaultdict(list)
    for row in read_table_rows(data_dir, "daily_rows"):
        if match := re.fullmatch(
            r"frontfile/(\d{4}/\d\d/\d\d)/[^/]*", row["file_path"]
        ):
            try:
                daily_rows[datetime.strptime(match[1], "%Y/%m/%d").date()].append(row)
            except ValueError:
                continue
    return dict(sorted(daily_rows.items()))


def test_distinct_counts(spark, data_dir):
    groups = defaultdict(
        list, {None: read_table_rows(data_dir, "daily_rows", "archive_rows")}
    )
    for row in groups[None]:
        groups[row["file_path"].rpartition("/")[0]].append(row)
    expected = {
        folder: (
            len(rows),
            approx_count(len({row["chem_id"] for row in rows} - {None}), 0.03),
            approx_count(len({row["std_inchi"] for row in rows} - {None, ""}), 0.03),
        )
        for folder, rows in groups.items()
    }
    result = estimates.approx_distinct_compounds(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in result} == expected


def test_store_growth(spark, data_dir):
    ids = {row["chem_id"] for row in read_table_rows(data_dir, "structures")}
    row_count = 0
    expected = []
    for day, rows in rows_by_day(data_dir).items():
        ids |= {row["chem_id"] for row in rows} - {None}
        row_count += len(rows)
        expected.append((day, row_count, approx_count(len(ids), 0.03)))
    result = sorted(estimates.approx_store_growth(spark, data_dir).collect())
    assert result == expected
    assert [row.size_estimate for row in result] == sorted(
        row.size_estimate for row in result
    )


def assert_finds_frequent(result_df, counts):
    total = sum(counts.values())
    rows_by_id = {row.chem_id: row for row in result_df.collect()}
    assert {
        chem_id for chem_id, count in counts.items() if count >= 0.002 * total
    } <= set(rows_by_id)
    for chem_id, row in rows_by_id.items():
        assert counts[chem_id] >= 0.001 * total
        assert abs(row.rows_estimate - counts[chem_id]) <= 0.001 * total
        assert row.all_rows == total


def test_frequent_compounds(spark, data_dir):
    ids = [
        row["chem_id"]
        for row in read_table_rows(data_dir, "daily_rows", "archive_rows")
    ]
    counts = Counter(chem_id for chem_id in ids if chem_id is not None)
    assert_finds_frequent(estimates.approx_frequent_compounds(spark, data_dir), counts)


def test_frequent_compounds_near_thresholds_with_long_tail(spark):
    df = spark.range(10**6, numPartitions=12).selectExpr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1010 = 1 THEN -2 ELSE id END AS chem_id"
    )
    counts = Counter(
        -1 if n % 500 == 0 else -2 if n % 1010 == 1 else n for n in range(10**6)
    )
    assert_finds_frequent(sketches.find_frequent_compounds(df), counts)


def test_link_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, tmp_path
):
    stored_inchis = {
        row["std_inchi"] for row in read_table_rows(data_dir, "structures")
    }
    query_counts = Counter(
        row["inchi"] for row in read_table_rows(data_dir, "house_compounds")
    )
    del query_counts[None]
    linkable = {
        inchi
        for inchi in query_counts
        if {inchi, re.split("/[bt]", inchi)[0]} & stored_inchis
    }

    result = estimates.approx_link_screen(spark, data_dir, str(tmp_path)).collect()
    candidates = {row.inchi for row in result if row.may_link}
    assert to_multiset(row[:2] for row in result) == to_multiset(query_counts.items())
    assert all(row.may_link is not None for row in result)
    assert linkable <= candidates
    assert len(candidates - linkable) <= 0.002 * len(query_counts) + 1

    saved_filter_df = VersionedTable(spark, str(tmp_path)).read()
    compounds_df = spark.read.parquet(f"{data_dir}/house_compounds.parquet")
    assert to_multiset(
        bloom.screen_inchis(compounds_df, saved_filter_df)
    ) == to_multiset(result)


def least_squares_fit(volumes):
    days = list(volumes)
    design_matrix = np.array(
        [
            [(day - days[0]).days, *(day.weekday() == n for n in range(7))]
            for day in days
        ],
        float,
    ).reshape(-1, 8)
    row_counts = np.array(list(volumes.values()))
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(row_counts))[0]
    )
    return [
        (d, n, pytest.approx(fit), n < fit / 2)
        for d, n, fit in zip(days, row_counts, fitted)
    ]


def test_volume_model_matches_least_squares_fit(spark, data_dir):
    volumes = {day: len(rows) for day, rows in rows_by_day(data_dir).items()}
    result_df = estimates.daily_volume_model(spark, data_dir)
    assert sorted(result_df.collect()) == least_squares_fit(volumes)


def test_volume_model_fits_less_than_one_week_of_data(spark):
    volumes = {date(2019, 1, 1): 5, date(2019, 1, 3): 500}
    df = spark.createDataFrame(list(volumes.items()), "feed_date date, row_total long")
    assert sorted(volume.fit_volumes(df).collect()) == least_squares_fit(volumes)

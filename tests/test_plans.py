"""Tests each named query against its reference SQL on sample, edge-case and empty tables."""

import re

import pytest

from molharbor.errors import MissingTableError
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
from tests.support import assert_matches_sql, get_physical_plan

SQL_BY_REPORT = {
    feed.feed_catalog: feed.FEED_CATALOG_SQL,
    feed.resolve_daily_files: feed.DAILY_FILES_SQL,
    feed.manifest_audit: feed.MANIFEST_AUDIT_SQL,
    feed.plan_load_requests: feed.REQUEST_SIZES_SQL,
    feed.missing_and_late_days: feed.DELIVERY_GAPS_SQL,
    feed.backlog_carry_over: feed.SETTLED_BACKLOG_SQL,
    feed.last_file_per_directory: feed.LAST_FILE_LOSSES_SQL,
    feed.unloaded_compounds: feed.UNLOADED_COMPOUNDS_SQL,
    files.parse_raw_lines: files.LOADABLE_LINES_SQL,
    files.quarantine_raw_lines: files.REJECTED_LINES_SQL,
    files.header_drift: files.HEADER_LAYOUTS_SQL,
    quality.constraint_violations: quality.CONSTRAINT_VIOLATIONS_SQL,
    quality.conflicting_ids: quality.CONFLICTING_IDS_SQL,
    quality.inchikey_consistency: quality.INVALID_KEYS_SQL,
    quality.structure_column_profile: quality.COLUMN_PROFILE_SQL,
    dedup.dedup_within_files: dedup.FIRST_ROW_PER_FILE_SQL,
    dedup.dedup_composite_key: dedup.FIRST_ROW_PER_PATENT_SQL,
    dedup.dedup_table_keep_last: dedup.LATEST_ROWS_SQL,
    dedup.dedup_table_keep_first: dedup.EARLIEST_ROWS_SQL,
    loads.daily_load_audit: loads.DAILY_REPORTS_SQL,
    loads.backfill_audit: loads.BACKFILL_REPORTS_SQL,
    loads.load_change_set: loads.CHANGE_SET_SQL,
    loads.structure_history: loads.STRUCTURE_VERSIONS_SQL,
    loads.batch_versus_daily_winners: loads.ORDER_SENSITIVE_COMPOUNDS_SQL,
    loads.reconcile_store_with_archive: loads.ARCHIVE_DIFFERENCES_SQL,
    loads.replay_daily_schedule: loads.REPLAYED_STORE_SQL,
    linking.link_compounds_tiered: linking.TIERED_LINKS_SQL,
    linking.link_compounds_exact: linking.EXACT_LINKS_SQL,
    linking.unmatched_compounds: linking.UNMATCHED_COMPOUNDS_SQL,
    linking.link_stereoisomers: linking.STEREOISOMER_LINKS_SQL,
    linking.link_coverage_by_set: linking.SET_COVERAGE_SQL,
    linking.compound_set_overlap: linking.SET_OVERLAPS_SQL,
    linking.link_changes_after_load: linking.LINK_CHANGES_SQL,
    linking.link_history: linking.LINK_PERIODS_SQL,
    linking.first_patent_sighting: linking.FIRST_OCCURRENCES_SQL,
    linking.link_same_skeleton: linking.SKELETON_LINKS_SQL,
    linking.link_charged_forms: linking.CHARGED_FORM_LINKS_SQL,
    linking.link_misspelt_inchis: linking.MISSPELT_LINKS_SQL,
    linking.novelty_at_registration: linking.NOVELTY_SQL,
    linking.novelty_by_patent_date: linking.PATENT_DATED_NOVELTY_SQL,
    linking.patents_citing_sets: linking.CITING_PATENTS_SQL,
    curation.shared_inchi_ids: curation.SHARED_INCHI_IDS_SQL,
    curation.stereo_families: curation.STEREO_FAMILIES_SQL,
    streams.stream_late_day_ledger: streams.DELIVERY_LEDGER_SQL,
    streams.stream_new_compounds: streams.NEW_COMPOUNDS_SQL,
    streams.stream_patent_alerts: streams.PATENT_ALERTS_SQL,
    streams.stream_link_registrations: streams.REGISTERED_LINKS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_REPORT, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, SQL_BY_REPORT[query])
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "query",
    [linking.link_compounds_tiered, loads.daily_load_audit, feed.unloaded_compounds],
)
def test_unused_smiles_column_is_pruned(spark, sample_dir, query):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(query(spark, sample_dir))
    )
    assert read_schemas and not any("smiles" in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "query", [quality.structure_column_profile, streams.stream_new_compounds]
)
def test_missing_table_error_includes_table_name(spark, tmp_path, query):
    with pytest.raises(MissingTableError, match="structures|daily_rows"):
        query(spark, str(tmp_path))

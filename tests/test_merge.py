"""Tests that deduplicating all batches in one aggregation matches loading them sequentially."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molharbor.operators.merge import MergePolicy, deduplicate_feed_rows
from molharbor.schema import STRUCTURE_SCHEMA
from tests.support import to_multiset

FILE_NAMES = "abcde"
FILES_STRATEGY = st.fixed_dictionaries(
    {name: st.lists(st.integers(0, 6), max_size=8) for name in FILE_NAMES}
)
BATCHES_STRATEGY = st.lists(
    st.lists(st.sampled_from(FILE_NAMES), unique=True), min_size=2, max_size=5
)


def simulate_sequential_load(files, batches, policy):
    table = []
    for file_names in batches:
        batch = {}
        for file_name in file_names:
            for line_no, chem_id in enumerate(files[file_name]):
                batch.setdefault(chem_id, f"{file_name}{line_no}")
        table += batch.items()
        if policy == MergePolicy.REPLACE:
            table = list(dict(table).items())
        elif policy == MergePolicy.KEEP:
            table = list(dict(reversed(table)).items())
    return table


@pytest.mark.parametrize("policy", MergePolicy)
@settings(max_examples=6, deadline=None, database=None)
@given(files=FILES_STRATEGY, batches=BATCHES_STRATEGY, partitions=st.integers(1, 5))
def test_deduplication_matches_sequential_load(
    spark, policy, files, batches, partitions
):
    feed_df = spark.createDataFrame(
        [
            (file_name, line_no, chem_id, f"{file_name}{line_no}", None, None)
            for file_name, chem_ids in files.items()
            for line_no, chem_id in enumerate(chem_ids)
        ],
        f"file_path string, line_no long, {STRUCTURE_SCHEMA}",
    )
    work_list_df = spark.createDataFrame(
        [
            (file_name, batch_seq, 0, file_seq, True)
            for batch_seq, file_names in enumerate(batches)
            for file_seq, file_name in enumerate(file_names)
        ],
        "file_path string, batch_seq int, day_seq int, file_seq int, listed boolean",
    )
    deduplicated_df = deduplicate_feed_rows(
        feed_df.repartition(partitions), work_list_df, policy
    )
    expected = simulate_sequential_load(files, batches, policy)
    assert to_multiset(deduplicated_df.select("chem_id", "smiles")) == to_multiset(
        expected
    )

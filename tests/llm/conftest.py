"""Fixtures for the corpus query tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory of the sample corpus tables with synthetic edge-case rows appended."""
    vectors = [None, [None] * 64, [float("nan")] * 64, [0.0] * 64]
    edge_case_rows = {
        "documents": [
            {"doc_id": 9000 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "pages": [
            {"page_id": 9000 + n, "url": url}
            for n, url in enumerate([None, "", "a://.org/"])
        ],
        "embeddings": [
            {"vec_id": 9000 + 50 * n, "embedding": v} for n, v in enumerate(vectors)
        ],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)

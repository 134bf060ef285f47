"""Compare connected components and identity clusters with a reference union-find."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from molharbor.operators.components import connected_components
from molharbor.plans.curation import compound_identity_clusters
from tests.support import to_multiset, find_component_roots, read_table_rows


def make_graph():
    """Build long shuffled and sequential ID chains, a star, self-loops, duplicates and random edges."""
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(-500, 500), 1000)),
        *pairwise(range(2**40, 2**40 + 1000)),
    ]
    edges += [(leaf, 9999) for leaf in range(5000, 8000)]
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(600)
    ]
    return [*edges, *edges[:50], (4000, 4000)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("chunk_edges", [10**6, 40])
def test_components_span_tasks_and_chunks(spark, chunk_edges):
    roots_df = connected_components(
        spark.createDataFrame(make_graph(), "a long, b long"), chunk_edges
    )
    expected = find_component_roots(make_graph()).items()
    assert to_multiset(roots_df) == to_multiset(
        (node, root) for node, root in expected if node != root
    )


def test_identity_clusters(spark, data_dir):
    edges, first_id_by_inchi = [], {}
    for row in read_table_rows(data_dir, "structures", "archive_rows", "daily_rows"):
        chem_id, inchi = row["chem_id"], row["std_inchi"]
        if chem_id is not None:
            edges.append(
                (
                    chem_id,
                    first_id_by_inchi.setdefault(inchi, chem_id) if inchi else chem_id,
                )
            )
    clusters = find_component_roots(edges)
    sizes = Counter(clusters.values())
    expected = [(chem_id, root, sizes[root]) for chem_id, root in clusters.items()]
    assert to_multiset(compound_identity_clusters(spark, data_dir)) == to_multiset(
        expected
    )

"""Test the suffix automaton against substring search, and license detection on synthetic text."""

from importlib.resources import files

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molharbor.llm import queries, scan_licenses
from molharbor.llm.license_texts import LICENSE_TEXTS
from molharbor.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

SYMBOLS = st.lists(st.integers(0, 2), min_size=1, max_size=12)
MIT_WORDS = LICENSE_TEXTS[0][1].split()


def scanned(spark, texts, **options):
    return sorted(
        scan_licenses(make_df(spark, list(enumerate(texts))), **options).collect()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(SYMBOLS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_return_longest_common_suffixes(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        expected = {
            (sequence_index, stop): size
            for sequence_index, sequence in enumerate(sequences)
            for stop in range(1, len(sequence) + 1)
            for size in range(1, min(stop, end) + 1)
            if sequence[stop - size : stop] == text[end - size : end]
        }
        assert length == max(expected.values(), default=0)
        assert automaton.matches(state, length, 1) == expected


def test_distinguishes_similar_license_templates(spark):
    rows = scanned(
        spark,
        [
            f"{generate_text(1, 20)} {text} {generate_text(2, 9)}"
            for _, text in LICENSE_TEXTS
        ],
    )
    assert [row.labels for row in rows] == [[label] for label, _ in LICENSE_TEXTS]
    assert {tuple(row.spans[0])[1:] == (20, row.n_words - 9, 1.0) for row in rows} == {
        True
    }


def test_span_includes_warranty_disclaimer(spark):
    warranty = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
    LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
    OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
    full_license, warranty_only = scanned(
        spark, [" ".join([*MIT_WORDS, warranty]), warranty]
    )
    assert list(map(tuple, full_license.spans)) == [
        ("mit", 0, full_license.n_words, 1.0)
    ]
    assert warranty_only.spans == []


def test_detects_license_body_without_title_or_notice(spark):
    labels = ["apache-2", "gpl-2", "gpl-3", "lgpl-2.1", "lgpl-3", "mpl-2", "cc0"]
    bodies_dir = files("molharbor.llm") / "license_bodies"
    bodies = [
        (bodies_dir / f"{label}.txt").read_text("utf-8").split() for label in labels
    ]
    rows = scanned(spark, [" ".join(body[20 : len(body) * 5 // 6]) for body in bodies])
    assert [row.labels for row in rows] == [[label] for label in labels]
    assert all(row.spans[0][1:3] == (0, row.n_words) for row in rows)


def test_chains_matches_across_edits_but_not_large_gaps_or_reordering(spark):
    edited = [
        "#",
        *MIT_WORDS[:20],
        "KANO",
        "tools",
        *MIT_WORDS[22:50],
        "\n#",
        *MIT_WORDS[53:],
    ]
    with_gap = [*MIT_WORDS[:40], generate_text(1, 200), *MIT_WORDS[40:]]
    reordered = [*MIT_WORDS[54:], *MIT_WORDS[27:54], *MIT_WORDS[:27]]
    repeated = [*MIT_WORDS, generate_text(1, 5), *MIT_WORDS]
    rows = scanned(
        spark,
        [
            " ".join(text)
            for text in (edited, with_gap, reordered, MIT_WORDS[:30], repeated)
        ],
    )
    assert [len(row.spans) for row in rows] == [1, 0, 0, 0, 2]
    assert (
        rows[0].spans[0][:3] == ("mit", 0, rows[0].n_words) and 0.9 < rows[0].score < 1
    )


def test_finds_all_phrase_occurrences_within_document_boundaries(spark):
    phrases = [("echo", "ha ha"), ("single", "Zed")]
    rows = scanned(spark, ["HA-ha_ha ho ha", "ha zed", "haé ha"], phrases=phrases)
    assert [list(map(tuple, row.mentions)) for row in rows] == [
        [("echo", 0), ("echo", 1)],
        [("single", 1)],
        [],
    ]
    assert [row.score for row in rows] == [1, 1, 0]


def test_returns_each_edge_case_row_once_without_shuffle(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    rows.append((1, f"{generate_text(1, 300_000)} All rights reserved"))
    result_df = scan_licenses(
        with_conflicting_columns(make_df(spark, rows), "score", "scan")
    )
    actual = result_df.select("labels", "score", "scan").collect()
    assert actual == [([], 0, "mine")] * (len(rows) - 1) + [
        (["all-rights-reserved"], 1, "mine")
    ]
    plan = get_physical_plan(result_df.where("n_words > 0"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    assert scanned(spark, []) == []


def test_prefers_first_duplicate_template_and_rejects_empty_templates(spark):
    assert scanned(spark, ["a b c"], templates=[("z", "a b c"), ("y", "a b c")])[
        0
    ].labels == ["z"]
    with pytest.raises(ValueError):
        scanned(spark, [], templates=[("empty", "...")])


def test_license_scan_matches_reference_sql(spark, corpus_dir):
    result_df = queries.license_scan(spark, corpus_dir)
    assert_matches_statement(
        result_df, corpus_dir, "documents", queries.LICENSE_MENTIONS_SQL
    )

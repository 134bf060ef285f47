"""Detect licence texts in documents, including modified copies.

All templates are indexed in a word-level generalised suffix automaton. Streaming a document through
it yields the longest template match ending at each word. Long matches that occur in the same order
in the document and a template are chained, and chains with enough template coverage are reported as
spans. Runs in a single scan with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from molharbor.llm.frames import (
    wrap_rows,
    expand_struct,
    broadcast_with_class,
    unwrap_rows,
)
from molharbor.llm.license_texts import LICENSE_TEXTS
from molharbor.llm.suffix_automaton import SuffixAutomaton
from molharbor.llm.text import Words, byte_table, split_words, make_text_udf

# Cap the total word count of all templates, since the automaton is broadcast to every executor.
MAX_TEMPLATE_WORDS = 500_000

_LETTERS_AND_DIGITS = byte_table(
    (b for b in range(128) if not chr(b).isalnum()), lower=True
)
_SCAN_TYPE = (
    "n_words long, mentions array<struct<label: string, first_word: long>>, "
    "spans array<struct<label: string, first_word: long, end_word: long, coverage: double>>"
)


@dataclass(frozen=True)
class Chaining:
    """Thresholds for chaining matches into spans.

    A match needs at least ``min_match`` words, and consecutive matches may be up to ``max_gap``
    words apart. A chain must cover at least the fraction ``min_coverage`` of its template.
    Templates of at most ``exact_words`` words require an exact match, since a single word may
    distinguish one licence from another.
    """

    min_match: int = 3
    max_gap: int = 12
    min_coverage: float = 0.7
    exact_words: int = 15


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEXTS,
    phrases: Sequence[tuple[str, str]] = (),
    chaining: Chaining = Chaining(),
) -> DataFrame:
    """Scan each full ``text`` for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based. Adds these columns, overwriting input columns with the same names:

    * ``n_words``: the word count;
    * ``mentions``: ``label`` and ``first_word`` of every exact phrase match;
    * ``spans``: ``label``, ``first_word``, ``end_word`` and ``coverage`` of each template match.
      Overlapping spans resolve to the best match, with ties broken by template order;
    * ``labels``: the sorted, distinct labels of all mentions and spans;
    * ``score``: the maximum coverage, which is 1 for a mention and 0 if nothing matches.

    Null or empty texts have no words and no matches. Returns one row per input row, including
    duplicates. Empty input returns an empty DataFrame.
    """
    scanner = broadcast_with_class(
        docs.sparkSession, _LicenseScanner(templates, phrases, chaining)
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_TYPE))
    scan_udf = make_text_udf(
        lambda texts: pa.array(scanner.value.scan(texts), arrow_type), _SCAN_TYPE
    )
    scanned_df = wrap_rows(docs, expand_struct(scan_udf("text")))
    labels = F.sort_array(F.array_union("mentions.label", "spans.label"))
    max_coverage = F.zeroifnull(F.array_max("spans.coverage"))
    score = F.when(F.size("mentions") > 0, 1.0).otherwise(max_coverage)
    scanned_df = scanned_df.withColumns({"labels": labels, "score": score})
    return unwrap_rows(scanned_df, "n_words", "mentions", "spans", "labels", "score")


class _Match(NamedTuple):
    """A run of words common to a document and a template, or a chain of such runs."""

    start: int
    end: int
    template_end: int
    covered: int


class _LicenseScanner:
    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        phrases: Sequence[tuple[str, str]],
        chaining: Chaining,
    ) -> None:
        patterns = [*phrases, *templates]
        pattern_texts = pa.array([text for _, text in patterns], pa.string())
        words = split_words(pattern_texts, _LETTERS_AND_DIGITS)
        if (
            not patterns
            or not words.counts.all()
            or words.bounds[-1] > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"Templates need words, and at most {MAX_TEMPLATE_WORDS} together."
            )
        vocabulary, word_ids = words.distinct()
        self._vocabulary = vocabulary.spaced()
        self._automaton = SuffixAutomaton(
            ids.tolist() for ids in np.split(word_ids, words.bounds[1:-1])
        )
        self._labels = [label for label, _ in patterns]
        self._sizes = words.counts.tolist()
        self._phrase_total = len(phrases)
        self._chaining = chaining
        self._min_length = max(1, min(chaining.min_match, *self._sizes))

    def scan(self, texts: pa.Array) -> list[tuple]:
        words = split_words(texts, _LETTERS_AND_DIGITS)
        matches_by_text = [defaultdict(list) for _ in range(len(texts))]
        for text_idx, start, word_ids in self._known_runs(words):
            for template_id, match in self._maximal_matches(word_ids, start):
                matches_by_text[text_idx][template_id].append(match)
        return [
            (
                (count, self._mentions(matches), self._spans(matches))
                if matches
                else (count, [], [])
            )
            for count, matches in zip(words.counts.tolist(), matches_by_text)
        ]

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield runs of in-vocabulary words that are long enough to contain a match.

        Out-of-vocabulary words reset the automaton, so no match can cross them.
        """
        word_ids = (
            pc.index_in(words.spaced(), self._vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = np.insert(word_ids, words.bounds, -1)
        text_starts = words.bounds + np.arange(len(words.bounds)) + 1
        starts, ends = (np.flatnonzero(np.diff(word_ids >= 0)) + 1).reshape(-1, 2).T
        starts, ends = (
            offsets[ends - starts >= self._min_length] for offsets in (starts, ends)
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        runs = np.column_stack(
            [text_indices, starts - text_starts[text_indices], starts, ends]
        )
        for text_idx, first_word, start, end in runs.tolist():
            yield text_idx, first_word, word_ids[start:end].tolist()

    def _maximal_matches(
        self, word_ids: list[int], first_word: int
    ) -> Iterable[tuple[int, _Match]]:
        longest_matches = {}
        statistics = self._automaton.matching_statistics(word_ids)
        for end, (state, length) in enumerate(statistics, first_word + 1):
            if length >= self._min_length:
                occurrences = self._automaton.matches(state, length, self._min_length)
                for (template_id, template_end), size in occurrences.items():
                    match = _Match(end - size, end, template_end, size)
                    longest_matches[template_id, match.start, template_end - size] = (
                        template_id,
                        match,
                    )
        return longest_matches.values()

    def _mentions(self, matches: dict[int, list[_Match]]) -> list[tuple[str, int]]:
        occurrences = {
            (match.start, phrase_id)
            for phrase_id in range(self._phrase_total)
            for match in matches.get(phrase_id, ())
            if match.covered == self._sizes[phrase_id]
        }
        return [
            (self._labels[phrase_id], start) for start, phrase_id in sorted(occurrences)
        ]

    def _spans(
        self, matches: dict[int, list[_Match]]
    ) -> list[tuple[str, int, int, float]]:
        candidates = []
        for template_id in matches.keys() - range(self._phrase_total):
            size = self._sizes[template_id]
            if size <= self._chaining.exact_words:
                chains, min_covered = matches[template_id], size
            else:
                chains = self._chains(matches[template_id])
                min_covered = self._chaining.min_coverage * size
            for chain in chains:
                if chain.covered >= min_covered:
                    num_unmatched = (size - chain.covered) + (
                        chain.end - chain.start - chain.covered
                    )
                    candidates.append(
                        (num_unmatched - 2 * chain.covered, template_id, chain)
                    )

        spans, used_positions = [], set()
        for _, template_id, chain in sorted(candidates):
            if used_positions.isdisjoint(range(chain.start, chain.end)):
                used_positions.update(range(chain.start, chain.end))
                coverage = chain.covered / self._sizes[template_id]
                spans.append(
                    (self._labels[template_id], chain.start, chain.end, coverage)
                )
        return sorted(spans, key=lambda span: span[1])

    def _chains(self, matches: list[_Match]) -> Iterator[_Match]:
        """Yield the highest-coverage chain ending at each match of at least ``min_match`` words."""
        max_gap, active_chains = self._chaining.max_gap, []
        for match in sorted(
            m for m in matches if m.covered >= self._chaining.min_match
        ):
            active_chains = [
                chain for chain in active_chains if match.start - chain.end <= max_gap
            ]
            best_chain = match
            for chain in active_chains:
                template_advance = match.template_end - chain.template_end
                gain = min(match.covered, match.end - chain.end, template_advance)
                can_extend = gain > 0 and template_advance - match.covered <= max_gap
                if can_extend and chain.covered + gain > best_chain.covered:
                    best_chain = match._replace(
                        start=chain.start, covered=chain.covered + gain
                    )
            active_chains.append(best_chain)
            yield best_chain

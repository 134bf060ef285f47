"""Remove repeated passages using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine. As in ERa (Mansour et al., VLDB 2011),
prefixes are extended until the suffixes under each fit in memory, and each group is built as a
separate subtree. An internal node at least one window deep represents a right-maximal repeat, and
its leaves give the positions. Overlapping repeats are merged into maximal spans. Seeds and prefixes
are identified by 64-bit hashes; the subtrees compare the actual words.

Shuffling every suffix to its subtree would copy the corpus once per word of a window, so suffixes
that cannot add a repeat are pruned. A window's *seed* is its minimizer: the n-gram of about half
its length with the smallest hash. Consecutive windows with the same seed form a *phrase*. Equal
windows have equal seeds, so:

* If a phrase's seed occurs once, its suffixes attach to shallow nodes. None is shuffled.
* A duplicated phrase is covered by the node of its first suffix. Only that suffix is shuffled.
* If different phrases share a seed, a repeat may start anywhere in them. All suffixes are shuffled
  for one copy of each phrase.

Each suffix is truncated at the end of its phrase, since the next phrase covers what follows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from molharbor.llm.frames import (
    ROW_KEY,
    SaveFn,
    wrap_rows,
    expand_struct,
    row_key,
    broadcast_with_class,
    unwrap_rows,
    workspace,
)
from molharbor.llm.hashing import RollingHash
from molharbor.llm.prefixes import PrefixPartitioner, Suffixes, build_prefix_partitioner
from molharbor.llm.suffix_tree import build_suffix_tree
from molharbor.llm.text import (
    PRESERVE_CASE,
    SPACE,
    split_words,
    text_batches,
    make_text_udf,
)
from molharbor.storage import checkpoint

# Average bytes of suffix text per subtree. A prefix whose suffixes exceed this is extended.
GROUP_BYTES = 4 << 20

_KEY_SCHEMA = "id_hash long, text_hash int"
_SPANS_TYPE = "array<struct<first_word: int, end_word: int>>"


def remove_repeats(
    docs: DataFrame, window: int = 35, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. Repeats are detected on the original
    input and all occurrences are removed, even within one document. Each word is removed with its
    trailing whitespace; the remaining text keeps its formatting.

    Returns every row with its updated ``text``, the original ``n_words``, ``n_removed`` and
    ``spans``: the maximal removed ranges, as 0-based ``[first_word, end_word)``. These replace
    input columns of the same names; other columns pass through.

    Null, empty and short texts are unchanged. A long text is processed in full by one task. Every
    row counts as a document, even if its ``doc_id`` is null or duplicated, so duplicate rows are
    treated as repeats of each other. Empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    with workspace(docs.sparkSession, "substrings") as save:
        texts = docs.select(*row_key(), "text")
        candidates, text_bytes = _phrases_to_index(texts, window, save)
        repeats = _find_repeats(
            texts.join(candidates, ROW_KEY), text_bytes, window, group_bytes, save
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("first_word", "end_word")))
        merged_spans = F.arrow_udf(_merge_spans, _SPANS_TYPE)(sorted_spans).alias(
            "spans"
        )
        spans = checkpoint(save(repeats.groupBy(*ROW_KEY).agg(merged_spans)))
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    joined = wrap_rows(docs, *row_key()).join(spans, ROW_KEY, "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    joined = joined.select(
        "row", "spans", expand_struct(remove_spans_udf("row.text", "spans"))
    )
    return unwrap_rows(joined, "text", "n_words", "n_removed", "spans")


def _phrases_to_index(
    texts: DataFrame, window: int, save: SaveFn
) -> tuple[DataFrame, int]:
    """Return candidate phrases per document, with ``n_suffixes`` to index, and the corpus size."""
    metrics = Observation()
    schema = f"{_KEY_SCHEMA}, first_word int, n_words int, seed long, phrase long, loops boolean"
    with workspace(texts.sparkSession, "seeds") as save_temp:
        observed = texts.observe(
            metrics, F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes")
        )
        phrases = save_temp(
            observed.mapInArrow(partial(_find_phrases, window=window), schema)
        )
        is_ambiguous = (F.min("phrase") != F.max("phrase")) | F.bool_or("loops")
        seeds = phrases.groupBy("seed").agg(
            F.count("*").alias("uses"), is_ambiguous.alias("varied")
        )
        seeds = save_temp(seeds.where("uses > 1 OR varied").drop("uses"))
        # Both sides are materialized tables, so AQE can split a skewed seed across tasks.
        matched = save_temp(phrases.join(seeds, "seed").drop("seed"))

        span_cols = [*ROW_KEY, "first_word", "n_words"]
        first_suffixes = matched.select(*span_cols, F.lit(1).alias("n_suffixes"))
        deduped = matched.where(F.col("varied") & (F.col("n_words") > window)).groupBy(
            "phrase"
        )
        deduped = deduped.agg(F.min(F.struct(*span_cols)).alias("place")).select(
            "place.*"
        )
        later_suffixes = deduped.select(
            *ROW_KEY,
            F.col("first_word") + 1,
            F.col("n_words") - 1,
            F.col("n_words") - window,
        )
        spans = F.sort_array(
            F.collect_set(F.struct("first_word", "n_words", "n_suffixes"))
        )
        candidates = (
            first_suffixes.union(later_suffixes)
            .groupBy(*ROW_KEY)
            .agg(spans.alias("wanted"))
        )
        return save(candidates), metrics.get["bytes"]


def _find_repeats(
    texts: DataFrame, text_bytes: int, window: int, group_bytes: int, save: SaveFn
) -> DataFrame:
    """Build the suffix subtrees and return the spans of repeats at least ``window`` words long."""
    metrics = Observation()
    base_schema = f"{_KEY_SCHEMA}, first_word int"
    phrases = texts.mapInArrow(
        _read_phrases, f"{base_schema}, n_suffixes int, size long, text binary"
    )
    phrases = save(phrases.observe(metrics, F.sum("size").alias("bytes")).drop("size"))
    suffix_bytes = metrics.get.get("bytes") or 1
    partitioner = broadcast_with_class(
        texts.sparkSession, build_prefix_partitioner(phrases, window, group_bytes)
    )

    # Small prefix groups share a tree. Trees are built in passes that each shuffle at most the
    # corpus size, which bounds disk usage regardless of how much text is duplicated.
    n_passes = math.ceil(suffix_bytes / max(text_bytes, 16 * GROUP_BYTES))
    n_groups = math.ceil(suffix_bytes / n_passes / group_bytes)

    def run_pass(pass_id: int) -> DataFrame:
        suffixes = phrases.mapInArrow(
            lambda batches: _partition_suffixes(
                batches, partitioner.value, pass_id, n_passes, n_groups
            ),
            f"group long, {base_schema}, stem_depth int, text binary",
        )
        grouped = suffixes.groupBy("group")
        return grouped.applyInArrow(
            lambda group: _find_subtree_repeats(group, window),
            f"{base_schema}, end_word int",
        )

    return reduce(
        DataFrame.union, (save(run_pass(pass_id)) for pass_id in range(n_passes))
    )


def _find_phrases(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into phrases. ``loops`` flags one whose seed recurs, so it may repeat itself."""
    seed_words = (window + 1) // 2
    n_ngrams = window - seed_words + 1
    for batch in text_batches(batches):
        words = split_words(batch["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        if not window_counts.any():
            continue
        rolling_hash = RollingHash(words.hashes())
        positions = np.arange(words.bounds[-1] - seed_words + 1)
        ngram_hashes = rolling_hash.of(positions, positions + seed_words)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        seed_positions = _leftmost_minima(ngram_hashes, n_ngrams)[starts]
        seeds, rows = ngram_hashes[seed_positions], lengths_to_run_ids(window_counts)

        runs = np.flatnonzero(
            np.r_[True, (seeds[1:] != seeds[:-1]) | (rows[1:] != rows[:-1])]
        )
        first_idx = np.flatnonzero(
            concat_ranges(0, np.diff(runs, append=len(starts))) % n_ngrams == 0
        )
        last_idx = np.append(first_idx[1:], len(starts)) - 1
        phrase_starts = starts[first_idx]
        phrase_ends = starts[last_idx] + window
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows[first_idx]) for name in ROW_KEY},
                "first_word": (phrase_starts - words.bounds[rows[first_idx]]).astype(
                    np.int32
                ),
                "n_words": (phrase_ends - phrase_starts).astype(np.int32),
                "seed": seeds[first_idx].view(np.int64),
                "phrase": rolling_hash.of(phrase_starts, phrase_ends).view(np.int64),
                "loops": seed_positions[first_idx] != seed_positions[last_idx],
            }
        )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _read_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, 1 << 18):
        words = split_words(batch["text"])
        rows = lengths_to_run_ids(batch["wanted"].value_lengths().to_numpy())
        candidates = batch["wanted"].flatten()
        first_word, n_words, n_suffixes = (
            column.to_numpy() for column in candidates.flatten()
        )
        starts = words.bounds[rows] + first_word
        offset_sums = run_sums(
            words.starts[concat_ranges(starts, n_suffixes)],
            lengths_to_offsets(n_suffixes),
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ROW_KEY},
                "first_word": first_word,
                "n_suffixes": n_suffixes,
                "size": words.starts[starts + n_words] * n_suffixes - offset_sums,
                "text": words.joined(starts, n_words),
            }
        )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch],
    partitioner: PrefixPartitioner,
    pass_id: int,
    n_passes: int,
    n_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes for one pass, each assigned to a group by its prefix.

    A suffix that is itself an oversized prefix is already known to repeat. It is assigned to a
    random group and truncated to one word.
    """
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for batch in text_batches(batches):
        suffixes = Suffixes(batch)
        prefixes, depths = partitioner.descend(suffixes)
        indices = np.flatnonzero(prefixes % n_passes == pass_id)
        rows, lengths, depths = (
            suffixes.rows[indices],
            suffixes.lengths[indices],
            depths[indices],
        )
        random_groups = rng.integers(n_groups, size=len(indices))
        first_words = batch["first_word"].to_numpy()[rows] + suffixes.skipped[indices]
        yield pa.record_batch(
            {
                "group": np.where(
                    depths == lengths,
                    random_groups,
                    prefixes[indices] // n_passes % n_groups,
                ),
                **{name: batch[name].take(rows) for name in ROW_KEY},
                "first_word": first_words.astype(np.int32),
                "stem_depth": depths.astype(np.int32),
                "text": suffixes.texts(
                    indices, np.where(depths == lengths, 1, lengths)
                ),
            }
        )


def _find_subtree_repeats(group: pa.Table, window: int) -> pa.Table:
    """Return the repeated span of each suffix whose parent node is at least ``window`` deep."""
    words = split_words(group["text"])
    _, symbols = words.distinct()
    tree = build_suffix_tree(symbols, words.bounds[:-1], words.bounds[1:])
    depths = np.maximum(tree.longest_repeats(), group["stem_depth"].to_numpy())
    ends = pa.array(group["first_word"].to_numpy() + depths, pa.int32())
    leaves = group.select([*ROW_KEY, "first_word"]).append_column("end_word", ends)
    return leaves.filter(depths >= window)


def _merge_spans(repeats: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans in each document's sorted repeats."""
    rows = lengths_to_run_ids(repeats.value_lengths().to_numpy())
    starts, ends = (
        (rows << 32) + field.to_numpy() for field in repeats.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    spans = pa.StructArray.from_arrays(
        [
            starts[is_new_span].astype(np.int32),
            max_ends[np.roll(is_new_span, -1)].astype(np.int32),
        ],
        ["first_word", "end_word"],
    )
    counts = np.bincount(rows[is_new_span], minlength=len(repeats))
    return pa.ListArray.from_arrays(lengths_to_offsets(counts).astype(np.int32), spans)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    bounds = lengths_to_offsets(spans.value_lengths().to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    for row in np.flatnonzero(np.diff(bounds)):
        text, row_spans = cleaned[row], slice(bounds[row], bounds[row + 1])
        is_space = (
            np.frombuffer(b" " + text.translate(PRESERVE_CASE), np.uint8) == SPACE
        )
        word_starts = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        gaps = zip(
            [0, *word_starts[ends[row_spans]]],
            [*word_starts[starts[row_spans]], len(text)],
        )
        cleaned[row] = b"".join(text[start:end] for start, end in gaps)
        n_removed[row] = (ends[row_spans] - starts[row_spans]).sum()
    return pa.StructArray.from_arrays(
        [
            pa.array(cleaned, pa.binary()).view(pa.string()),
            split_words(texts).counts,
            n_removed,
        ],
        ["text", "n_words", "n_removed"],
    )

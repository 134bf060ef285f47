"""Distributed training and scoring for an n-gram language model with Katz backoff.

Following Katz, "Estimation of Probabilities from Sparse Data" (1987), a word ``w`` after the
context ``h`` has the probability::

    P(w | h) = discounted(c(h w)) / c(h)     if the model contains the n-gram
               weight(h) * P(w | h')         otherwise, where h' is h without its first word

Counts use Good-Turing discounting. ``weight(h)`` is the leftover probability mass divided by the
lower-order mass of the words not stored for that context, so every distribution sums to one. The
leftover unigram mass is assigned to the unknown word.

Word IDs are assigned in descending order of frequency. Each order is stored as a table with one
row per n-gram. Document tokens are joined to that table, and only unmatched tokens back off to the
next lower order. Only counts of counts and the sizes of skewed shards are collected to the driver:
a corpus of N tokens has fewer than sqrt(2 N) distinct counts.

N-grams are partitioned into shards, whose number scales with the corpus. Records are packed into
bundles for the shuffle, since the overhead of one row per token far exceeds the computation itself.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    coalesce_batches,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from molharbor.llm.bundles import (
    Columns,
    bundle_schema,
    pack_bundles,
    run_bounds,
    sort_codes,
    sorted_runs,
    concat_bundles,
    sum_by_key,
    taken,
    unpack_bundles,
)
from molharbor.llm.frames import STEP_SETTINGS, with_rank, workspace
from molharbor.llm.hashing import mix64
from molharbor.llm.text import LOWER_CASE, split_words, text_batches
from molharbor.session import default_settings
from molharbor.storage import (
    RecordLog,
    checkpoint,
    escape_glob,
    make_output_path,
    scratch_folder,
)

# Target text size of a block of documents.
BLOCK_BYTES = 6 << 20

# Large corpora are shuffled in multiple passes (waves) to limit peak disk usage.
MIN_WAVE_TOKENS = 4_000_000
MAX_WAVES = 8

# Target number of tokens a task processes at once. Shards with twice as many are split.
SHARD_TOKENS = 400_000
_MIN_SHARDS = 64
# Number of shards' worth of data per task when rescanning materialized rows.
_SCAN_SHARDS = 16

# Good-Turing discounting applies up to this count; larger counts are considered reliable.
MAX_DISCOUNTED_COUNT = 5
# Minimum discount for any count, so every context reserves probability mass for unseen words.
MIN_DISCOUNT = 0.01
# Absolute discount for small counts when the counts of counts are too irregular for Good-Turing.
FALLBACK_DISCOUNT = 0.5

UNKNOWN, START, FIRST_WORD = range(3)
_END_HASH = 0
_COMMON_WORDS = 1 << 17
_SHARD_STEP = 7919
_FILE_ROWS = 1 << 19

# Dtypes of the bundled columns other than word IDs.
_COLUMN_DTYPES = {
    "place": np.int32,
    **dict.fromkeys(["row", "block", "word", "count"], np.int64),
    **dict.fromkeys(["lower", "probability", "weight", "gain"], np.float64),
}

# Coalesce small files and shuffle partitions to amortize the fixed overhead of a Python task.
_TASK_SETTINGS = {
    **STEP_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}

# Parquet options for tables with one whole block per row.
_BLOCK_WRITE_OPTIONS = {
    "maxRecordsPerFile": "8",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
# Every wave reads all encoded blocks, so disable compression to avoid repeated decompression.
_ENCODED_WRITE_OPTIONS = {**_BLOCK_WRITE_OPTIONS, "compression": "none"}
_BUNDLE_WRITE_OPTIONS = {
    **_BLOCK_WRITE_OPTIONS,
    "maxRecordsPerFile": "0",
    "compression": "snappy",
    "parquet.page.size.row.check.max": "32",
}
# N-grams are sorted within each shard, which suits Parquet v2 delta encoding.
_MODEL_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(_FILE_ROWS),
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class CountSummary:
    """Model statistics that are small enough to send to every task.

    ``word_classes`` holds ``[count, number of words]`` pairs in descending order of count.
    ``discounted`` holds each order's discounted values for counts 0 to ``MAX_DISCOUNTED_COUNT``.
    ``waves`` is the number of waves in which the n-grams were written.
    """

    documents: int
    word_classes: list[list[int]]
    discounted: list[list[float]]
    waves: int = 1

    @property
    def order(self) -> int:
        return len(self.discounted)

    @cached_property
    def tokens(self) -> int:
        return sum(count * num_words for count, num_words in self.word_classes)

    @cached_property
    def vocabulary_size(self) -> int:
        return sum(num_words for _, num_words in self.word_classes)

    @cached_property
    def types(self) -> Mapping[str, type]:
        """The dtype of each bundled column. Word IDs and counts use int32 when they fit.

        The count of the most frequent word is an upper bound on every n-gram count.
        """
        id_type = np.int32 if FIRST_WORD + self.vocabulary_size < 1 << 31 else np.int64
        count_type = np.int32 if self._classes[0].max() < 1 << 31 else np.int64
        return defaultdict(
            lambda: id_type, _COLUMN_DTYPES, count=count_type, end_count=count_type
        )

    def word_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's training count, derived from its frequency-ranked ID."""
        return self._by_word(self._classes[0], ids)

    def word_probabilities(self, ids: np.ndarray) -> np.ndarray:
        probabilities = self.discount(1, self._classes[0]) / max(self.tokens, 1)
        probabilities[UNKNOWN] = self.unknown_probability()
        return self._by_word(probabilities, ids)

    def classified(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word ID of each frequency class, and the class of each of ``ids``."""
        first_ids = lengths_to_offsets(self._classes[1])[:-1]
        return first_ids, self._by_word(np.arange(len(first_ids)), ids)

    def discount(self, order: int, counts: np.ndarray) -> np.ndarray:
        discounted = np.take(
            self.discounted[order - 1], counts.astype(np.int64), mode="clip"
        )
        return np.where(
            counts > MAX_DISCOUNTED_COUNT, counts - MIN_DISCOUNT, discounted
        )

    def discount_column(self, order: int, count: Column) -> Column:
        discounted = F.get(F.lit(self.discounted[order - 1]), count.cast("int"))
        return F.when(count > MAX_DISCOUNTED_COUNT, count - MIN_DISCOUNT).otherwise(
            discounted
        )

    def unknown_probability(self) -> float:
        if not self.word_classes:
            return 1.0
        counts, class_sizes = self._classes[:, FIRST_WORD:]
        return float((counts - self.discount(1, counts)) @ class_sizes) / self.tokens

    def _by_word(self, class_values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        class_ends = np.cumsum(self._classes[1])
        lookup = class_values.repeat(
            np.diff(np.minimum(class_ends, _COMMON_WORDS), prepend=0)
        )
        values = lookup.take(ids.astype(np.int64), mode="clip")
        rare = np.flatnonzero(ids >= len(lookup))
        values[rare] = class_values[
            np.searchsorted(class_ends, ids[rare].astype(np.int64), "right")
        ]
        return values

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.array([[0, 1], [self.documents, 1], *self.word_classes]).T


@dataclass(frozen=True)
class KatzModel:
    """A trained model whose tables are stored in ``folder``."""

    spark: SparkSession
    folder: str
    summary: CountSummary

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model written by a completed ``train_katz`` run."""
        record = RecordLog(spark, f"{folder}/summary").read(1)
        return cls(spark, folder, CountSummary(**record["summary"]))

    def vocabulary(self) -> DataFrame:
        """Return each word's hash (``word``), ID (``number``) and ``count``."""
        return self._table("words", "word long, number long, count long")

    def ngrams(self, order: int) -> DataFrame:
        """Return each n-gram's word IDs (``word_1``, ...), ``count`` and ``probability``."""
        if order == 1:
            df = self.vocabulary().withColumnRenamed("number", "word_1")
            df = df.withColumn("context_count", F.lit(self.summary.tokens))
        else:
            df = self._entries(order)
        probability = self.summary.discount_column(order, F.col("count")) / F.col(
            "context_count"
        )
        return df.select(*_words(order), "count", probability.alias("probability"))

    def weights(self, order: int) -> DataFrame:
        """Return the contexts of this order's n-grams with their log10 backoff ``weight``."""
        df = self._entries(order).where(F.col("weight").isNotNull())
        return df.select(*_words(order - 1), "weight")

    def _entries(self, order: int) -> DataFrame:
        schema = _long_schema(*_words(order), "count", "context_count")
        return self._table(f"ngrams-{order}", f"{schema}, weight double")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )

    def _files(self, name: str) -> DataFrame:
        return self.spark.read.load(escape_glob(f"{self.folder}/{name}"), "binaryFile")


def train_katz(
    docs: DataFrame, min_counts: Sequence[int] = (1, 1), folder: str | None = None
) -> KatzModel:
    """Train a model on the full ``text`` of each document and write it to a new ``folder``.

    ``min_counts`` gives the minimum count required to store an n-gram, for each order from 2 up.
    The default is an unpruned trigram model. With higher cutoffs, the mass of pruned n-grams goes
    to the backoff distribution. They are still counted, since the discounts depend on them.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null or
    empty text yields only the end token. Duplicate rows are all counted, and other columns are
    ignored. Empty input produces a model that treats every token as the unknown word.
    """
    if sorted([1, *min_counts]) != [1, *min_counts]:
        raise ValueError(
            "The least counts must be positive, and must not fall as the order rises."
        )
    spark = docs.sparkSession
    with (
        default_settings(spark, _TASK_SETTINGS),
        scratch_folder(spark, "blocks") as scratch,
    ):
        with workspace(spark, "words", _BLOCK_WRITE_OPTIONS) as save_words:
            hashed_blocks = save_words(
                _build_hashed_blocks(docs.select(F.lit(0).alias("doc_id"), "text"))
            )
            model = _fit_unigram_model(
                hashed_blocks, folder or make_output_path(spark, "katz-model")
            )
            blocks = _write_encoded_blocks(
                hashed_blocks, model, model.summary.tokens, scratch
            )
        if min_counts:
            model = _add_orders(blocks, model, min_counts[:2])
        for min_count in min_counts[2:]:
            model = _add_orders(blocks, model, [min_count])
    RecordLog(spark, f"{model.folder}/summary").write(
        1, {"summary": asdict(model.summary)}
    )
    return model


def score_documents(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Return each row's integer ``doc_id`` and ``score``, the log10 probability of its ``text``.

    The result also includes ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``
    (the score under a unigram model with add-0.5 smoothing). Texts are scored in full; a null or
    empty text yields only the end token. Duplicate rows and rows with a null ID are scored
    normally, other columns are ignored, and empty input produces an empty result.
    """
    spark, wave_gains = docs.sparkSession, []
    with (
        default_settings(spark, _TASK_SETTINGS),
        scratch_folder(spark, "blocks") as scratch,
        workspace(spark, "sums") as save,
    ):
        with workspace(spark, "words", _BLOCK_WRITE_OPTIONS) as save_words:
            hashed_blocks = save_words(_build_hashed_blocks(docs))
            (tokens,) = (
                hashed_blocks.select(F.explode("lengths"))
                .agg(F.zeroifnull(F.sum("col")))
                .first()
            )
            blocks = _write_encoded_blocks(hashed_blocks, model, tokens, scratch)
        layouts = [
            _ShardLayout.by_context(tokens, order, model.summary).balanced(
                blocks, model.ngrams(order)
            )
            for order in range(model.summary.order, 1, -1)
        ]
        for wave in range(layouts[0].waves if layouts else 0):
            wave_gains.append(save(_context_gains(blocks, model, layouts, wave)))
        scores = _unigram_scores(blocks, model.summary)
        if wave_gains:
            gains = (
                reduce(DataFrame.union, wave_gains)
                .groupBy("row")
                .agg(F.sum("gain").alias("gain"))
            )
            scores = scores.join(gains, "row").withColumn(
                "score", F.col("score") + F.col("gain")
            )
        return checkpoint(scores.drop("row", "gain"))


def good_turing(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Compute Katz's Good-Turing discounted values for counts 0 to ``MAX_DISCOUNTED_COUNT``."""
    freqs = defaultdict(int, counts_of_counts)
    max_count = MAX_DISCOUNTED_COUNT
    correction = (max_count + 1) * freqs[max_count + 1] / freqs[1] if freqs[1] else 1
    discounted = [0.0]
    for count in range(1, max_count + 1):
        adjusted = 0.0
        if freqs[count] and correction < 1:
            adjusted = (
                (count + 1) * freqs[count + 1] / freqs[count] - count * correction
            ) / (1 - correction)
        discounted.append(
            adjusted
            if 0 < adjusted <= count - MIN_DISCOUNT
            else count - FALLBACK_DISCOUNT
        )
    return discounted


@dataclass(frozen=True)
class _ShardLayout:
    """Partitioning of one order's n-grams into waves, then into shards by ``keys``.

    The wave is determined by the last context word, which is preserved during backoff. ``crowded``
    maps each skewed shard to its number of splits.
    """

    order: int
    keys: list[str]
    waves: int
    width: int
    types: Mapping[str, type]
    crowded: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def by_context(cls, tokens: int, order: int, summary: CountSummary) -> _ShardLayout:
        num_waves = _wave_count(tokens)
        return cls(
            order,
            _words(order - 1),
            num_waves,
            _shard_count(tokens / num_waves),
            summary.types,
        )

    def balanced(
        self, blocks: DataFrame, lookup_df: DataFrame | None = None
    ) -> _ShardLayout:
        """Return a layout that splits skewed shards, based on their token counts in ``blocks``.

        If ``lookup_df`` must be replicated to each split, limit the number of splits so that each
        receives more tokens than replicated rows.
        """

        def count_shard_tokens(ngrams: Columns) -> pa.RecordBatch:
            tokens = np.bincount(self.of(ngrams))
            return pa.record_batch(
                {"shard": np.flatnonzero(tokens), "tokens": tokens[tokens > 0]}
            )

        token_counts = _map_ngrams(
            blocks, self, None, count_shard_tokens, _long_schema("shard", "tokens")
        )
        token_counts = token_counts.groupBy("shard").agg(
            F.sum("tokens").alias("tokens")
        )
        token_counts = dict(
            token_counts.where(F.col("tokens") >= 2 * SHARD_TOKENS).collect()
        )
        if not token_counts:
            return self
        large_lookup_sizes = {}
        if lookup_df is not None:
            shard = sum(
                lookup_df[key] * step for key, step in self._steps.items()
            ) % len(self._parts)
            lookup_sizes = lookup_df.groupBy(shard).count()
            large_lookup_sizes = dict(
                lookup_sizes.where(F.col("count") > SHARD_TOKENS).collect()
            )
        split_counts = {
            n: tokens // large_lookup_sizes.get(n, SHARD_TOKENS)
            for n, tokens in token_counts.items()
        }
        return replace(
            self, crowded={n: count for n, count in split_counts.items() if count > 1}
        )

    def scanned(self, df: DataFrame) -> DataFrame:
        """Coalesce materialized rows into fewer partitions for a lightweight scan."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.coalesce(max(self.width // _SCAN_SHARDS, parallelism))

    def of(self, rows: Columns) -> np.ndarray:
        terms = (rows[key] * np.int64(step) for key, step in self._steps.items())
        return _fast_mod(reduce(np.add, terms), len(self._parts))

    def is_split(self, rows: Columns) -> np.ndarray:
        return (self._parts > 1)[self.of(rows)]

    def is_first_part(self, shard: int) -> bool:
        return shard < len(self._parts)

    def dealt(self, rows: Columns, salt: str | None = None) -> pa.RecordBatch:
        """Bundle rows by shard, salting skewed shards with a hash of the ``salt`` column."""
        shard_ids = self.of(rows)
        if self.crowded:
            skewed_idx = np.flatnonzero((self._parts > 1)[shard_ids])
            split_ids = (
                mix64(rows[salt][skewed_idx]).view(np.int64)
                % self._parts[shard_ids[skewed_idx]]
            )
            shard_ids[skewed_idx] += split_ids * len(self._parts)
        return pack_bundles(rows, shard_ids, self.types)

    def copied(self, rows: Columns) -> pa.RecordBatch:
        """Bundle rows by shard and replicate each bundle to every split of its shard."""
        bundles = pack_bundles(rows, self.of(rows), self.types)
        split_counts = self._parts[bundles["shard"].to_numpy()]
        replicas = bundles.take(lengths_to_run_ids(split_counts))
        shard_ids = replicas["shard"].to_numpy() + concat_ranges(0, split_counts) * len(
            self._parts
        )
        return replicas.set_column(0, "shard", pa.array(shard_ids))

    @cached_property
    def _steps(self) -> dict[str, int]:
        """Per-key multipliers for the shard ID, chosen so that ``shard % waves`` is the wave."""
        return {
            **dict.fromkeys(self.keys, self.waves * _SHARD_STEP),
            f"word_{self.order - 1}": 1,
        }

    @cached_property
    def _parts(self) -> np.ndarray:
        return np.array(
            [self.crowded.get(n, 1) for n in range(self.waves * self.width)]
        )


def _build_hashed_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into blocks with word counts. Tokens are indices into ``words``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(
            text_batches(batches, BLOCK_BYTES // 8), BLOCK_BYTES
        ):
            words = split_words(batch["text"], LOWER_CASE)
            distinct_words, indices = words.distinct()
            indices = np.insert(indices + 1, words.bounds[1:], 0)
            block = _build_block(
                rows=batch["row"], doc_ids=batch["doc_id"], lengths=words.counts + 1
            )
            hashes = np.insert(distinct_words.hashes(), 0, _END_HASH)
            yield (
                block.append_column("word_total", pa.array([len(hashes)]))
                .append_column("words", _to_binary_value(hashes))
                .append_column("counts", _to_binary_value(np.bincount(indices)))
                .append_column("places", _pack_tokens(indices))
            )

    row_id = F.monotonically_increasing_id().alias("row")
    texts = docs.select(row_id, F.col("doc_id").cast("long"), "text")
    schema = _long_array_schema("rows", "doc_ids", "lengths")
    schema += ", word_total long, words binary, counts binary, places binary"
    return texts.mapInArrow(tokenize, schema).withColumn("block", F.col("rows")[0])


def _fit_unigram_model(hashed_blocks: DataFrame, folder: str) -> KatzModel:
    """Write the vocabulary and return the resulting unigram model."""

    def sum_word_counts(bundles: pa.Table) -> pa.Table:
        return pa.table(
            sum_by_key(unpack_bundles(bundles, _COLUMN_DTYPES), ["word"], "count")
        )

    (num_docs,) = hashed_blocks.agg(F.zeroifnull(F.sum(F.size("rows")))).first()
    with workspace(hashed_blocks.sparkSession, "vocabulary") as save:
        words = _bundle_block_words(
            hashed_blocks, _word_shard_count(hashed_blocks), "count"
        ).groupBy("shard")
        words = save(words.applyInArrow(sum_word_counts, _long_schema("word", "count")))
        counts_of_counts = words.groupBy("count").agg(F.count("*")).collect()
        word_id = (F.col("rank") + FIRST_WORD).alias("number")
        words = with_rank(words, [F.desc("count"), "word"], save).select(
            "word", word_id, "count"
        )
        words.write.options(**_MODEL_WRITE_OPTIONS).parquet(f"{folder}/words")
    word_classes = sorted(map(list, counts_of_counts), reverse=True)
    summary = CountSummary(num_docs, word_classes, [good_turing(dict(word_classes))])
    return KatzModel(hashed_blocks.sparkSession, folder, summary)


def _write_encoded_blocks(
    hashed_blocks: DataFrame, model: KatzModel, tokens: int, folder: str
) -> DataFrame:
    """Encode materialized blocks and write them to ``folder``, a subset of input files per pass."""
    file_names = sorted(path.rpartition("/")[2] for path in hashed_blocks.inputFiles())
    num_passes = min(math.ceil(_wave_count(tokens) / 2), max(len(file_names), 1))
    for pass_idx in range(num_passes):
        subset = hashed_blocks.where(
            F.col("_metadata.file_name").isin(file_names[pass_idx::num_passes])
        )
        blocks = _encode_blocks(subset, model)
        blocks.write.options(**_ENCODED_WRITE_OPTIONS).parquet(folder, mode="append")
    return model.spark.read.schema(blocks.schema).parquet(escape_glob(folder))


def _encode_blocks(hashed_blocks: DataFrame, model: KatzModel) -> DataFrame:
    """Replace block-local token indices with the model's word IDs."""
    passthrough_cols = ["rows", "doc_ids", "lengths"]
    dtypes = model.summary.types
    num_shards = max(
        _word_shard_count(hashed_blocks), _shard_count(model.summary.vocabulary_size)
    )

    def bundle_by_hash(words: Columns) -> pa.RecordBatch:
        return pack_bundles(words, words["word"] % num_shards, dtypes)

    def lookup_word_ids(bundles: pa.Table, vocabulary: pa.Table) -> pa.Table:
        words = unpack_bundles(bundles, dtypes)
        word_ids = _lookup_values(
            words, unpack_bundles(vocabulary, dtypes), ["word"], "number", UNKNOWN
        )
        id_mapping = {"place": words["place"], "number": word_ids}
        return pa.table(pack_bundles(id_mapping, words["block"], dtypes))

    def encode_block(block: pa.Table, bundles: pa.Table) -> pa.Table:
        ((row_ids, doc_ids, lengths, packed),) = _iter_blocks(
            block.drop_columns("block").to_batches()
        )
        id_mapping = unpack_bundles(bundles, dtypes)
        word_ids = np.empty_like(id_mapping["number"])
        word_ids[id_mapping["place"]] = id_mapping["number"]
        documents = pa.table(
            _build_block(rows=row_ids, doc_ids=doc_ids, lengths=lengths)
        )
        return documents.append_column(
            "ids", _pack_tokens(word_ids[_unpack_tokens(packed, lengths)])
        )

    columns = ["word", "number"]
    vocab_bundles = _map_files(
        model._files("words"), columns, bundle_by_hash, bundle_schema(*columns)
    )
    words = _bundle_block_words(hashed_blocks, num_shards, "block", "place").groupBy(
        "shard"
    )
    words = words.cogroup(vocab_bundles.groupBy("shard"))
    ids_by_block = words.applyInArrow(
        lookup_word_ids, bundle_schema("place", "number")
    ).groupBy("shard")
    blocks = (
        hashed_blocks.select("block", *passthrough_cols, "places")
        .groupBy("block")
        .cogroup(ids_by_block)
    )
    return blocks.applyInArrow(
        encode_block, _long_array_schema(*passthrough_cols) + ", ids binary"
    )


def _bundle_block_words(
    hashed_blocks: DataFrame, num_shards: int, *extra_cols: str
) -> DataFrame:
    """Bundle each block's distinct words by hash, with their count, block ID or local index."""
    output_cols = ["word", *extra_cols]

    def bundle_by_hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, hashes, counts in _iter_blocks(batches):
            hashes = np.frombuffer(hashes, np.int64)
            columns = {
                "word": hashes,
                "count": np.frombuffer(counts, np.int64),
                "block": np.full(len(hashes), row_ids[0].as_py()),
                "place": np.arange(len(hashes)),
            }
            yield pack_bundles(
                {name: columns[name] for name in output_cols},
                hashes % num_shards,
                _COLUMN_DTYPES,
            )

    # Rename the columns so the result can later be cogrouped with the source blocks.
    columns = hashed_blocks.select("rows", "words", "counts").toDF(
        "members", "hashes", "tallies"
    )
    return columns.mapInArrow(bundle_by_hash, bundle_schema(*output_cols))


def _add_orders(
    blocks: DataFrame, model: KatzModel, min_counts: Sequence[int]
) -> KatzModel:
    """Write the n-grams of the next higher order, or bigrams and trigrams together."""
    cutoffs = dict(enumerate(min_counts, model.summary.order + 1))
    summary, max_order = model.summary, max(cutoffs)
    # Bigrams need no join to a lower-order table, so they need not be partitioned by suffix.
    keys = _words(max_order)[1:] if max_order > 2 else _words(max_order)
    layout = replace(
        _ShardLayout.by_context(summary.tokens, max_order, summary), keys=keys
    )
    if max_order == 3:
        layout = layout.balanced(blocks)
    elif max_order > 3:
        layout = layout.balanced(
            blocks,
            model.ngrams(max_order - 1).select(_words(max_order - 1)).toDF(*keys),
        )
    with ExitStack() as stack:
        # Delete each wave's intermediate counts from disk as soon as its n-grams are written.
        scopes = [stack.enter_context(ExitStack()) for _ in range(layout.waves)]
        wave_counts = []
        for wave, scope in enumerate(scopes):
            save = scope.enter_context(
                workspace(model.spark, "counts", _BUNDLE_WRITE_OPTIONS)
            )
            wave_counts.append(save(_count_ngrams(blocks, model, layout, wave)))
        counts = layout.scanned(reduce(DataFrame.union, wave_counts))
        counts_of_counts = [
            _counts_of_counts(_select_order(counts, order), summary.types)
            for order in cutoffs
        ]
        discounted = [*summary.discounted, *map(good_turing, counts_of_counts)]
        summary = replace(summary, discounted=discounted, waves=layout.waves)
        for wave, scope in enumerate(scopes):
            for order, min_count in cutoffs.items():
                ngrams = _compute_backoff_weights(
                    _select_order(wave_counts[wave], order), summary, order, min_count
                )
                path = f"{model.folder}/ngrams-{order}/wave={wave}"
                ngrams.write.options(**_MODEL_WRITE_OPTIONS).parquet(path)
            scope.close()
    return replace(model, summary=summary)


def _count_ngrams(
    blocks: DataFrame, model: KatzModel, layout: _ShardLayout, wave: int
) -> DataFrame:
    """Count one wave's n-grams for the orders being added, and bundle them by context.

    Summing trigram counts by suffix gives the bigram counts, so one corpus shuffle computes both.
    """
    summary = model.summary
    word_cols = _words(layout.order)
    orders = range(summary.order + 1, layout.order + 1)
    context_layouts = {
        order: _ShardLayout.by_context(summary.tokens, order, summary)
        for order in orders
    }
    output_cols = [name for order in orders for name in _count_columns(order).values()]

    def count_block(ngrams: Columns) -> pa.RecordBatch:
        counts = {
            **{col: ngrams[col] for col in word_cols},
            "count": np.ones_like(ngrams["word_1"]),
        }
        if layout.order != 3:
            return layout.dealt(sum_by_key(counts, word_cols, "count"), salt="word_1")
        if not layout.crowded:
            return layout.dealt(counts)
        # Few trigrams repeat within a block, so only pre-aggregate those in skewed shards.
        is_skewed = layout.is_split(counts)
        skewed_counts = sum_by_key(taken(counts, is_skewed), word_cols, "count")
        # Each split sees only some of the trigrams that share a suffix. Replicate their total as
        # a sentinel trigram starting with UNKNOWN, which never occurs in the training data.
        totals = sum_by_key(skewed_counts, layout.keys, "count")
        totals = {"word_1": np.full_like(totals["word_2"], UNKNOWN), **totals}
        bundles = [
            layout.dealt(rows, salt="word_1")
            for rows in (taken(counts, ~is_skewed), skewed_counts)
        ]
        return pa.concat_batches([*bundles, layout.copied(totals)])

    def bundle_by_context(*tables: Columns) -> pa.Table:
        batches = [
            context_layouts[order].dealt(ngrams).rename_columns(_count_columns(order))
            for order, ngrams in zip(orders, tables)
        ]
        return concat_bundles(batches, output_cols)

    def count_bigrams(bundles: pa.Table) -> pa.Table:
        return bundle_by_context(
            sum_by_key(unpack_bundles(bundles, layout.types), word_cols, "count")
        )

    def count_trigrams(bundles: pa.Table) -> pa.Table:
        ngrams = sum_by_key(
            unpack_bundles(bundles, layout.types), [*layout.keys, "word_1"], "count"
        )
        bounds = run_bounds(ngrams["word_2"], ngrams["word_3"])
        is_total = ngrams["word_1"] == UNKNOWN
        totals = (
            ngrams["count"][is_total]
            if is_total.any()
            else run_sums(ngrams["count"], bounds)
        )
        ngrams["end_count"] = totals.repeat(np.diff(bounds))
        run_starts = (
            bounds[:-1]
            if layout.is_first_part(bundles["shard"][0].as_py())
            else bounds[:0]
        )
        values = [ngrams[name][run_starts] for name in [*layout.keys, "end_count"]]
        bigrams = dict(zip(_count_columns(2), values))
        return bundle_by_context(
            bigrams, taken(ngrams, ~is_total) if is_total.any() else ngrams
        )

    def count_higher_order(bundles: pa.Table, lower_bundles: pa.Table) -> pa.Table:
        ngrams = sum_by_key(unpack_bundles(bundles, layout.types), word_cols, "count")
        ngrams["lower"] = _lookup_values(
            ngrams,
            unpack_bundles(lower_bundles, layout.types),
            layout.keys,
            "probability",
        )
        return bundle_by_context(ngrams)

    counts = _map_ngrams(
        blocks, layout, wave, count_block, bundle_schema(*word_cols, "count")
    )
    shards = counts.groupBy("shard")
    schema = bundle_schema(*output_cols)
    if layout.order <= 3:
        return shards.applyInArrow(
            count_bigrams if layout.order == 2 else count_trigrams, schema
        )
    lower_order_df = _stored(model, layout, wave, layout.keys)
    return shards.cogroup(lower_order_df.groupBy("shard")).applyInArrow(
        count_higher_order, schema
    )


def _count_columns(order: int) -> dict[str, str]:
    """Map n-gram count columns to order-prefixed names, so several orders can share a table.

    Trigrams include their suffix bigram's count; higher orders include the suffix's probability.
    """
    backoff_cols = {2: [], 3: ["end_count"]}.get(order, ["lower"])
    return {
        name: f"order_{order}_{name}"
        for name in [*_words(order), "count", *backoff_cols]
    }


def _select_order(counts: DataFrame, order: int) -> DataFrame:
    columns = [
        F.col(prefixed).alias(name) for name, prefixed in _count_columns(order).items()
    ]
    return counts.select("shard", *columns).where(F.col("count").isNotNull())


def _counts_of_counts(counts: DataFrame, dtypes: Mapping[str, type]) -> dict[int, int]:
    """Return the number of n-grams with each count needed for Good-Turing discounting."""
    small_counts = np.arange(1, MAX_DISCOUNTED_COUNT + 2)

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngram_counts = unpack_bundles(pa.table(batch), dtypes)["count"]
            freqs = [np.count_nonzero(ngram_counts == count) for count in small_counts]
            yield pa.record_batch(
                {"count": small_counts, "size": np.array(freqs, np.int64)}
            )

    histograms = counts.select("shard", "count").mapInArrow(
        compute_histograms, _long_schema("count", "size")
    )
    return dict(histograms.groupBy("count").sum("size").collect())


def _compute_backoff_weights(
    counts: DataFrame, summary: CountSummary, order: int, min_count: int
) -> DataFrame:
    """Return the n-grams to store, with the normalizing backoff weight on one row per context.

    Each context contributes at most one n-gram per vocabulary word to its shard.
    """
    word_cols = _words(order)
    long_cols = [*word_cols, "count", "context_count"]

    def get_lower_order_probs(ngrams: Columns) -> np.ndarray:
        if order == 2:
            return summary.word_probabilities(ngrams["word_2"])
        if order == 3:
            # Every word is followed by a token, so its context count equals its unigram count.
            return summary.discount(2, ngrams["end_count"]) / summary.word_counts(
                ngrams["word_2"]
            )
        return ngrams["lower"]

    def compute_weights(bundles: pa.Table) -> pa.Table:
        ngrams = unpack_bundles(bundles, summary.types)
        ngrams = taken(ngrams, sorted_runs([ngrams[col] for col in word_cols])[0])
        bounds = run_bounds(*(ngrams[col] for col in word_cols[:-1]))
        ngrams["context_count"] = run_sums(ngrams["count"], bounds, np.int64).repeat(
            np.diff(bounds)
        )
        if min_count > 1:
            ngrams = taken(ngrams, ngrams["count"] >= min_count)
            bounds = run_bounds(*(ngrams[col] for col in word_cols[:-1]))
        discounted_totals = run_sums(summary.discount(order, ngrams["count"]), bounds)
        leftover_mass = np.maximum(
            1 - discounted_totals / ngrams["context_count"][bounds[:-1]], 1e-15
        )
        lower_order_mass = np.maximum(
            1 - run_sums(get_lower_order_probs(ngrams), bounds), 1e-15
        )
        weights = np.full(bounds[-1], np.nan)
        weights[bounds[:-1]] = np.log10(leftover_mass / lower_order_mass)
        long_arrays = {
            name: ngrams[name].astype(np.int64, copy=False) for name in long_cols
        }
        return pa.table(
            {**long_arrays, "weight": pa.array(weights, mask=np.isnan(weights))}
        )

    return counts.groupBy("shard").applyInArrow(
        compute_weights, _long_schema(*long_cols) + ", weight double"
    )


def _context_gains(
    blocks: DataFrame, model: KatzModel, layouts: Sequence[_ShardLayout], wave: int
) -> DataFrame:
    """Compute each ``row``'s log10 ``gain`` over the unigram model for its tokens in one wave."""
    top_layout = layouts[0]
    schema = bundle_schema("row", *_words(top_layout.order))
    pending = _map_ngrams(
        blocks,
        top_layout,
        wave,
        lambda ngrams: top_layout.dealt(ngrams, salt="row"),
        schema,
    )
    for layout, lower_layout in zip(layouts, [*layouts[1:], None]):
        lookup_df = _stored(model, layout, wave, _words(layout.order), "weight")
        pending = _apply_backoff(
            pending, lookup_df, model.summary, layout, lower_layout
        )

    def sum_gains(bundles: pa.Table) -> pa.Table:
        return pa.table(
            sum_by_key(unpack_bundles(bundles, _COLUMN_DTYPES), ["row"], "gain")
        )

    return pending.groupBy("shard").applyInArrow(sum_gains, "row long, gain double")


def _apply_backoff(
    pending: DataFrame,
    lookup_df: DataFrame,
    summary: CountSummary,
    layout: _ShardLayout,
    lower_layout: _ShardLayout | None,
) -> DataFrame:
    """Score one order, bundling the accumulated gains and the unmatched tokens for the next order.

    Gains are partitioned by row into negative shard IDs, so one shuffle handles both record types.
    """
    word_cols = _words(layout.order)
    lower_word_cols = word_cols[:-1] if lower_layout else []
    output_cols = ["row", *lower_word_cols, "gain"]

    def bundle_by_row(row_gains: Columns) -> pa.RecordBatch:
        shard_ids = _fast_mod(mix64(row_gains["row"]).view(np.int64), layout.width)
        bundles = pack_bundles(row_gains, shard_ids, _COLUMN_DTYPES)
        return bundles.set_column(0, "shard", pc.subtract(-1, bundles["shard"]))

    def score_shard(
        key: tuple[pa.Scalar], bundles: pa.Table, entries: pa.Table
    ) -> pa.Table:
        if key[0].as_py() < 0:
            previous_gains = unpack_bundles(
                bundles.select(["shard", "row", "gain"]), _COLUMN_DTYPES
            )
            return concat_bundles(
                [bundle_by_row(sum_by_key(previous_gains, ["row"], "gain"))],
                output_cols,
            )
        ngrams = unpack_bundles(
            bundles.select(["shard", "row", *word_cols]), layout.types
        )
        probabilities, weights = _lookup_ngrams(
            ngrams, unpack_bundles(entries, layout.types), word_cols
        )
        gains = np.log10(
            probabilities / summary.word_probabilities(ngrams[word_cols[-1]])
        )
        unmatched_idx = np.flatnonzero(np.isnan(probabilities))
        gains[unmatched_idx], unmatched = weights[unmatched_idx], taken(
            ngrams, unmatched_idx
        )

        bounds = run_bounds(ngrams["row"])
        results = [
            bundle_by_row(
                {"row": ngrams["row"][bounds[:-1]], "gain": run_sums(gains, bounds)}
            )
        ]
        if lower_layout:
            suffixes = {
                name: unmatched[col]
                for name, col in zip(lower_word_cols, word_cols[1:])
            }
            results.append(
                lower_layout.dealt({"row": unmatched["row"], **suffixes}, salt="row")
            )
        return concat_bundles(results, output_cols)

    schema = bundle_schema(*output_cols)
    return (
        pending.groupBy("shard")
        .cogroup(lookup_df.groupBy("shard"))
        .applyInArrow(score_shard, schema)
    )


def _unigram_scores(blocks: DataFrame, summary: CountSummary) -> DataFrame:
    """Compute each document's token counts and unigram scores from its word IDs."""

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, doc_ids, lengths, packed in _iter_blocks(batches):
            ids = _unpack_tokens(packed, lengths)
            bounds = lengths_to_offsets(lengths.to_numpy())
            first_ids, classes = summary.classified(ids)
            counts = summary.word_counts(first_ids)
            smoothed_probs = (counts + 0.5) / (
                summary.tokens + 0.5 * (summary.vocabulary_size + 1)
            )
            yield pa.record_batch(
                {
                    "row": row_ids,
                    "doc_id": doc_ids,
                    "n_tokens": lengths,
                    "n_known": run_sums((counts > 0)[classes], bounds, np.int64),
                    "base_score": run_sums(np.log10(smoothed_probs)[classes], bounds),
                    "score": run_sums(
                        np.log10(summary.word_probabilities(first_ids))[classes], bounds
                    ),
                }
            )

    schema = (
        _long_schema("row", "doc_id", "n_tokens", "n_known")
        + ", base_score double, score double"
    )
    return blocks.select("rows", "doc_ids", "lengths", "ids").mapInArrow(
        score_blocks, schema
    )


def _map_ngrams(
    blocks: DataFrame,
    layout: _ShardLayout,
    wave: int | None,
    func: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's n-grams and ``row`` IDs, optionally filtered to one wave."""
    word_cols = _words(layout.order)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row_ids, lengths, packed in _iter_blocks(batches):
            ids = _unpack_tokens(packed, lengths)
            bounds = lengths_to_offsets(lengths.to_numpy())
            words = [ids]
            for _ in word_cols[1:]:
                # Left-pad each document with enough START tokens to fill a context.
                words.insert(0, np.roll(words[0], 1))
                words[0][bounds[:-1]] = START
            if wave is not None:
                indices = np.flatnonzero(_fast_mod(words[-2], layout.waves) == wave)
                words, bounds = [word[indices] for word in words], np.searchsorted(
                    indices, bounds
                )
            ngrams = {
                name: word.astype(layout.types[name])
                for name, word in zip(word_cols, words)
            }
            yield func({"row": row_ids.to_numpy().repeat(np.diff(bounds)), **ngrams})

    return layout.scanned(blocks.select("rows", "lengths", "ids")).mapInArrow(
        process_blocks, schema
    )


def _stored(
    model: KatzModel,
    layout: _ShardLayout,
    wave: int,
    word_cols: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Load a wave's n-grams as bundles of ``word_cols``, ``extra_cols`` and ``probability``."""
    summary, order = model.summary, len(word_cols)
    columns = [*_words(order), "count", "context_count", *extra_cols]

    def bundle_entries(entries: Columns) -> pa.RecordBatch:
        rows = dict(zip([*word_cols, *columns[order:]], entries.values()))
        if summary.waves % layout.waves:
            rows = taken(rows, _fast_mod(rows[word_cols[-2]], layout.waves) == wave)
        probability = summary.discount(order, rows.pop("count")) / rows.pop(
            "context_count"
        )
        return layout.copied({**rows, "probability": probability})

    files = model._files(f"ngrams-{order}")
    if (wave_gcd := math.gcd(layout.waves, summary.waves)) > 1:
        files = files.where(F.col("wave") % wave_gcd == wave % wave_gcd)
    schema = bundle_schema(*word_cols, *extra_cols, "probability")
    return _map_files(layout.scanned(files), columns, bundle_entries, schema)


def _map_files(
    files: DataFrame,
    columns: list[str],
    func: Callable[[Columns], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Read ``columns`` from each of the model's Parquet files and apply ``func`` to each batch.

    The files are small, so tasks receive them whole to avoid Spark's per-value transfer to Python.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (content,) in _iter_blocks(batches):
            file = pq.ParquetFile(content)
            for batch in file.iter_batches(
                _FILE_ROWS, columns=columns, use_threads=False
            ):
                yield func(
                    {n: batch[n].to_numpy(zero_copy_only=False) for n in columns}
                )

    return files.select("content").mapInArrow(read_files, schema)


def _lookup_values(
    rows: Columns,
    table: Columns,
    keys: Sequence[str],
    value_col: str,
    default: float = np.nan,
) -> np.ndarray:
    """Look up ``value_col`` in ``table`` by each row's ``keys``, using ``default`` if unmatched."""
    return np.append(table[value_col], default)[_places(rows, table, keys)]


def _lookup_ngrams(
    ngrams: Columns, entries: Columns, word_cols: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's stored probability (or NaN) and its context's backoff weight (or 0).

    A context's ID is the index of its weight, so the context and a word ID fit in one integer key.
    """
    weight_idx = np.flatnonzero(~np.isnan(entries["weight"]))
    contexts = {col: entries[col][weight_idx] for col in word_cols[:-1]}
    combined = {col: np.concatenate([entries[col], ngrams[col]]) for col in contexts}
    entry_contexts, query_contexts = np.split(
        _places(combined, contexts, word_cols[:-1]) + 1, [len(entries["weight"])]
    )
    rows = {**ngrams, "context": query_contexts}
    table = {**entries, "context": entry_contexts}
    probabilities = _lookup_values(
        rows, table, ["context", word_cols[-1]], "probability"
    )
    return probabilities, np.append(0, entries["weight"][weight_idx])[query_contexts]


def _places(rows: Columns, table: Columns, keys: Sequence[str]) -> np.ndarray:
    """Return each row's matching index in ``table``, or -1. The table's keys must be unique."""
    table_size = len(table[keys[0]])
    codes = sort_codes([np.concatenate([table[key], rows[key]]) for key in keys])
    return pd.Index(codes[:table_size]).get_indexer(codes[table_size:])


def _fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` using floor division, which is several times faster in NumPy."""
    return values - values // divisor * divisor


def _wave_count(tokens: int) -> int:
    return min(max(tokens // MIN_WAVE_TOKENS, 1), MAX_WAVES)


def _shard_count(rows: float) -> int:
    return max(math.ceil(rows / SHARD_TOKENS), _MIN_SHARDS)


def _word_shard_count(hashed_blocks: DataFrame) -> int:
    return _shard_count(hashed_blocks.agg(F.zeroifnull(F.sum("word_total"))).first()[0])


def _to_binary_value(values: np.ndarray) -> pa.Array:
    return to_binary_array(values, np.array([0, len(values)]))


def _pack_tokens(tokens: np.ndarray) -> pa.Array:
    """Pack tokens into one binary value: all low 16 bits, then high bits in the smallest dtype."""
    high_bits = tokens >> 16
    parts = tokens.astype(np.uint16), high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0))
    )
    return _to_binary_value(np.concatenate([part.view(np.uint8) for part in parts]))


def _unpack_tokens(packed: pa.Buffer, lengths: pa.Array) -> np.ndarray:
    num_tokens = pc.sum(lengths).as_py()
    high_bits = np.frombuffer(
        packed, f"u{len(packed) // num_tokens - 2}", offset=2 * num_tokens
    )
    tokens = high_bits.astype(np.uint32 if high_bits.itemsize <= 2 else np.uint64)
    tokens <<= 16
    tokens |= np.frombuffer(packed, np.uint16, num_tokens)
    return tokens


def _build_block(**columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a single-row batch with each column stored as an array."""
    return pa.record_batch(
        {name: pa.ListArray.from_arrays([0, len(c)], c) for name, c in columns.items()}
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.Array | pa.Buffer]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield [
                c.values if isinstance(c, pa.ListScalar) else c.as_buffer() for c in row
            ]


def _words(order: int) -> list[str]:
    return [f"word_{n}" for n in range(1, order + 1)]


def _long_schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def _long_array_schema(*names: str) -> str:
    return ", ".join(f"{name} array<long>" for name in names)

"""Language identification with hashed subword embeddings.

Implements the fastText model of Joulin et al., "Bag of Tricks for Efficient Text Classification"
(2017): a text's subword embeddings are mean-pooled and fed to a linear softmax classifier. The
model is trained with SGD on a bounded sample, and inference runs on full texts in a single scan.

A holdout split is used to calibrate two rejection criteria: low confidence, and a low ratio of
subwords seen during training (for example, text in an unseen script).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molharbor.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
)
from molharbor.llm.frames import (
    wrap_rows,
    expand_struct,
    broadcast_with_class,
    unwrap_rows,
)
from molharbor.llm.text import SPACE, Words, byte_table, split_words, make_text_udf

UNDETERMINED = "und"

# Subwords are byte n-grams of these lengths, with a space marking each word boundary.
SUBWORD_BYTES = (2, 3, 4, 5)

_LETTER_PATTERN = r"\p{L}"
_LETTERS = byte_table(
    (byte for byte in range(128) if not chr(byte).isalpha()), lower=True
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_CALIBRATION_SNIPPETS = 4000


@dataclass(frozen=True)
class LanguageTraining:
    """Sampling settings and hyperparameters for training.

    The sample has at most ``max_examples`` labelled rows, stratified evenly across the
    ``max_languages`` most frequent labels. Each row contributes ``example_chars`` characters from a
    random offset in its text. Each SGD step uses ``batch_size`` snippets of 1 to ``snippet_words``
    words.
    """

    max_examples: int = 10_000
    example_chars: int = 1000
    max_languages: int = 250
    bucket_bits: int = 18
    dimensions: int = 16
    steps_per_language: int = 250
    batch_size: int = 32
    snippet_words: int = 32
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, whose size depends only on the training settings.

    ``embeddings`` has one row per hash bucket, all zeros for buckets not seen in training. The
    logits of a text with n subwords are scaled by ``sharpness * min(n, full_evidence) ** growth``.
    ``min_familiar`` is the minimum ratio of known subwords required to accept a prediction.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    full_evidence: float = 1.0
    min_familiar: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        length_scale = np.clip(subword_counts, 1, self.full_evidence) ** self.growth
        return _softmax(logits * (self.sharpness * length_scale)[:, None])


def train_language_model(
    docs: DataFrame, config: LanguageTraining = LanguageTraining()
) -> LanguageModel:
    """Train and calibrate a model on the ``text`` and ``lang`` columns of a bounded sample.

    Rows with no label or no letters are skipped, and texts are deduplicated. Sampling is based on
    a hash of the text, so it is deterministic. Returns a model with no languages if there are no
    usable rows.
    """
    sample = _labelled_sample(docs, config)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    if not len(languages):
        return LanguageModel(
            (), np.zeros((2, 1), np.float32), np.zeros((1, 0), np.float32)
        )
    words = split_words(sample["text"], _LETTERS)
    rng = np.random.default_rng(config.seed)
    holdout_mask = concat_ranges(0, np.bincount(labels)) % 5 == 4
    sampler = _SnippetSampler(words, labels, ~holdout_mask, config.snippet_words, rng)
    model = _train_sgd(tuple(languages), sampler, config, rng)
    if holdout_mask.any():
        sampler = _SnippetSampler(
            words, labels, holdout_mask, config.snippet_words, rng
        )
    return _calibrate(model, *sampler.draw(_CALIBRATION_SNIPPETS))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add the prediction ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    Reads only ``text``, without truncation. A prediction is rejected if it scores below
    ``min_score`` or too few of the text's subwords are known; ``lang_pred`` is still populated.
    Ties go to the language that sorts first. Texts that are null or have no letters are labelled
    ``und``, scored 0 and rejected, as are all texts if the model has no languages.

    Returns one row per input row, including duplicates. The added columns overwrite input columns
    with the same names. Empty input returns an empty DataFrame.
    """
    prediction = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(True).alias("rejected"),
    )
    if model.languages:
        embedder = broadcast_with_class(docs.sparkSession, _TextEmbedder(model))
        predict_udf = make_text_udf(
            lambda texts: embedder.value.predict(texts, min_score),
            "lang_pred string, score double, rejected boolean",
        )
        prediction = F.when(
            F.col("text").rlike(_LETTER_PATTERN), predict_udf("text")
        ).otherwise(prediction)
    return unwrap_rows(
        wrap_rows(docs, expand_struct(prediction)), "lang_pred", "score", "rejected"
    )


class _TextEmbedder:
    """Mean-pools subword embeddings per text, embedding each distinct word only once."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = replace(model, embeddings=model.embeddings[:0])
        vectors = model.embeddings
        self._output = model.output
        # The output layer is linear, so apply it before pooling when that reduces the dimension.
        if len(model.languages) < vectors.shape[1]:
            vectors = vectors @ model.output
            self._output = np.eye(len(model.languages))
        is_known = model.embeddings.any(axis=1)
        table = np.column_stack([np.ones(len(vectors)), is_known, vectors]).astype(
            np.float32
        )
        # Bucket -1 means "no subword" and maps to a row of zeros.
        self._table = np.vstack([table, np.zeros_like(table[:1])])

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, subword count and known-subword ratio of each text."""
        vocabulary, word_ids = words.distinct()
        buckets = _subword_buckets(vocabulary.data, len(self._table) - 1)
        word_sums = run_sums(
            sum(self._table.take(row, axis=0) for row in buckets), vocabulary.starts
        )
        text_sums = run_sums(word_sums.take(word_ids, axis=0), words.bounds, np.float64)
        means = text_sums / np.maximum(text_sums[:, :1], 1)
        return means[:, 2:] @ self._output, text_sums[:, 0], means[:, 1]

    def predict(self, texts: pa.Array, min_score: float) -> pa.Array:
        logits, subword_counts, known_ratios = self.read(split_words(texts, _LETTERS))
        probabilities = self._model.probabilities(logits, subword_counts)
        scores = probabilities.max(axis=1)
        return pa.StructArray.from_arrays(
            [
                pc.take(pa.array(self._model.languages), probabilities.argmax(axis=1)),
                scores,
                (scores < min_score) | (known_ratios < self._model.min_familiar),
            ],
            ["lang_pred", "score", "rejected"],
        )


class _SnippetSampler:
    """Samples short word spans from a subset of the examples, balanced across languages."""

    def __init__(
        self,
        words: Words,
        labels: np.ndarray,
        example_mask: np.ndarray,
        max_words: int,
        rng: np.random.Generator,
    ) -> None:
        self._words = words
        self._labels = labels
        self._max_words = max_words
        self._random = rng
        weights = (
            example_mask / np.maximum(np.bincount(labels, example_mask), 1)[labels]
        )
        self._cumulative = np.cumsum(weights)

    def draw(self, size: int) -> tuple[Words, np.ndarray]:
        draws = self._random.random(size) * self._cumulative[-1]
        indices = np.searchsorted(self._cumulative, draws, "right")
        starts = self._words.bounds[indices]
        ends = self._words.bounds[indices + 1]
        lengths = ((self._max_words + 1) ** self._random.random(size)).astype(np.int64)
        lengths = np.minimum(lengths, ends - starts)
        texts = self._words.joined(
            self._random.integers(starts, ends - lengths + 1), lengths
        )
        return split_words(texts), self._labels[indices]


def _labelled_sample(docs: DataFrame, config: LanguageTraining) -> pa.Table:
    """Return excerpts of the texts with the lowest hashes per language, sorted by language."""
    labelled_df = docs.select("lang", "text").dropna()
    lang_counts = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = (
        lang_counts.orderBy(F.desc("texts"), "lang")
        .limit(config.max_languages)
        .collect()
    )
    if not lang_counts:
        return pa.table({"lang": [], "text": []})
    quota = max(1, config.max_examples // len(lang_counts))
    fractions = F.create_map(
        *(F.lit(x) for lang, n in lang_counts for x in (lang, quota / n))
    )
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "text"), 11)
    draw = text_hash / float(1 << 53) / F.try_element_at(fractions, F.col("lang"))
    num_offsets = F.greatest(F.length("text") - config.example_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", (text_hash % num_offsets + 1).cast("int"), config.example_chars
    )
    sample_df = labelled_df.where(draw < 1).select(
        "lang", excerpt.alias("text"), draw.alias("draw")
    )
    sample_df = sample_df.where(F.col("text").rlike(_LETTER_PATTERN)).distinct()
    sample_df = sample_df.orderBy("draw", "lang", "text").limit(config.max_examples)
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _subword_buckets(data: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash the subwords starting one byte before each position into buckets.

    Returns one row per n-gram length, with -1 where there is no valid subword.
    """
    padded = b" " + data.tobytes() + b" " * 8
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()
    in_word = np.frombuffer(padded, np.uint8) != SPACE
    buckets = np.empty((len(SUBWORD_BYTES), len(data)), np.int64)
    for row, length in zip(buckets, SUBWORD_BYTES):
        subwords = byte_windows & ((1 << 8 * length) - 1)
        row[:] = (subwords * _GOLDEN_RATIO >> 32) * num_buckets >> 32
        for offset in range(1, length - 1):
            row[~in_word[offset : offset + len(data)]] = -1
    return buckets


def _train_sgd(
    languages: tuple[str, ...],
    sampler: _SnippetSampler,
    config: LanguageTraining,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimise cross-entropy loss with SGD, decaying the learning rate linearly to zero."""
    dim = config.dimensions
    embeddings = np.zeros((1 << config.bucket_bits, dim), np.float32)
    output_weights = rng.normal(0, 1, (dim, len(languages))).astype(np.float32)
    num_steps = config.steps_per_language * len(languages)
    for step in range(num_steps):
        words, labels = sampler.draw(config.batch_size)
        buckets = _subword_buckets(words.data, len(embeddings)).T
        counts = run_sums((buckets >= 0).sum(axis=1), words.starts[words.bounds])
        buckets = buckets[buckets >= 0]
        vectors = embeddings.take(buckets, axis=0)
        unseen_buckets = buckets[vectors[:, 0] == 0]
        embeddings[unseen_buckets] = rng.normal(0, 1e-3, (len(unseen_buckets), dim))

        hidden = run_sums(vectors, lengths_to_offsets(counts)) / counts[:, None]
        logit_grads = _softmax(hidden @ output_weights)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads *= config.learning_rate * (1 - step / num_steps)
        updates = (logit_grads @ output_weights.T / counts[:, None]).astype(np.float32)[
            lengths_to_run_ids(counts)
        ]
        flat_indices = buckets[:, None] * dim + np.arange(dim)
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= hidden.T @ logit_grads / len(labels)
    return LanguageModel(languages, embeddings, output_weights)


def _calibrate(model: LanguageModel, words: Words, labels: np.ndarray) -> LanguageModel:
    """Grid-search the logit scaling to minimise holdout log loss, and set ``min_familiar``."""
    logits, subword_counts, known_ratios = _TextEmbedder(model).read(words)
    model = replace(
        model,
        full_evidence=subword_counts.max(),
        min_familiar=np.median(known_ratios) / 2,
    )

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-9).mean()

    grid = product(np.geomspace(0.01, 4, 27), np.linspace(0, 1, 6))
    return min((replace(model, sharpness=a, growth=b) for a, b in grid), key=log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)

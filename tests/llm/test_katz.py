"""Test the distributed Katz backoff model against an in-memory reference implementation."""

import math
import random
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from molharbor.llm import (
    KatzModel,
    bundles,
    frames,
    katz,
    queries,
    score_documents,
    train_katz,
)
from molharbor.storage import written_to
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_corpus_rows,
    make_df,
    split,
    with_conflicting_columns,
)

START, END = "start", "end"


def tokens(text):
    return [*(word.lower() for word in split(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts, min_counts):
        self.order = len(min_counts) + 1
        self.kept = defaultdict(dict)
        self.totals = Counter()
        self.words = Counter()
        for n, min_count in enumerate([1, *min_counts], 1):
            counts = Counter(ngram for text in texts for ngram in self.grams(text, n))
            good_turing_counts = katz.good_turing(Counter(counts.values()))
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                if count >= min_count:
                    discounted = (
                        good_turing_counts[count]
                        if count < len(good_turing_counts)
                        else count - katz.MIN_DISCOUNT
                    )
                    self.kept[ngram[:-1]][ngram[-1]] = discounted
        self.words.update(token for text in texts for token in tokens(text))
        self.weight = cache(self.weight)

    @staticmethod
    def grams(text, n):
        padded = [START] * (n - 1) + tokens(text)
        return zip(*(padded[k:] for k in range(n)))

    def probability(self, context, word):
        if word in self.kept[context]:
            return self.kept[context][word] / self.totals[context]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        backoff_mass = 1 - sum(
            self.probability(context, word) for word in self.kept[context]
        )
        if not context:
            return backoff_mass
        return backoff_mass / (
            1 - sum(self.probability(context[1:], w) for w in self.kept[context])
        )

    def row(self, text):
        counts = [self.words[token] for token in tokens(text)]
        smoothed_total = self.words.total() + 0.5 * (len(self.words) + 1)
        log_probs = (
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text, self.order)
        )
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in counts)
        return len(counts), sum(map(bool, counts)), base_score, sum(log_probs)


def generate_zipf_text(rng, num_words):
    return " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(num_words))


def test_counts_and_weights_are_stored_as_plain_columns(spark, tmp_path):
    texts = ["a a a b a", "b a b"]
    train_katz(make_df(spark, list(enumerate(texts))), folder=str(tmp_path / "model"))
    rows = spark.read.parquet(str(tmp_path / "model" / "ngrams-3")).collect()

    vocab = dict(enumerate([START, b"a", b"b", END], katz.START))
    stored = {
        (vocab[row.word_1], vocab[row.word_2], vocab[row.word_3]): row for row in rows
    }
    reference = ReferenceKatzModel(texts, (1, 1))
    counts = Counter(ngram for text in texts for ngram in reference.grams(text, 3))
    assert {ngram: row["count"] for ngram, row in stored.items()} == counts
    weights = {
        ngram[:2]: 10**row.weight
        for ngram, row in stored.items()
        if row.weight is not None
    }
    assert weights == pytest.approx(
        {ngram[:2]: reference.weight(ngram[:2]) for ngram in counts}
    )


def test_good_turing_total_discount_equals_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounted = katz.good_turing(count_of_counts)
    assert discounted[1] == pytest.approx((0.6 - 0.21) / 0.79)
    assert sum(
        count_of_counts[r] * (r - discounted[r]) for r in range(1, 6)
    ) == pytest.approx(1000)
    assert katz.good_turing({}) == [0, 0.5, 1.5, 2.5, 3.5, 4.5]


@pytest.mark.parametrize(
    ("min_counts", "waves"),
    [((1, 1, 2), 2), ((), 2), ((1,), 3)],
    ids=["four-grams", "unigrams", "bigrams"],
)
def test_scores_match_normalised_reference_model(
    spark, tmp_path, monkeypatch, min_counts, waves
):
    monkeypatch.setattr(katz, "MAX_WAVES", waves)
    monkeypatch.setattr(katz, "MIN_WAVE_TOKENS", 100)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2000)
    rng = random.Random(0)
    train_texts = [generate_zipf_text(rng, rng.randrange(80)) for _ in range(60)]
    train_texts += ["w1 w2 w1"] * 30 + EDGE_CASE_TEXTS
    texts = [
        *train_texts,
        *(generate_zipf_text(rng, 50) for _ in range(20)),
        generate_zipf_text(rng, 50_000),
    ]
    rows = [(n - 5, text) for n, text in enumerate(texts)] + [(None, "w1 unseen")] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "block", "payload", "score"
    )
    train_katz(
        docs_df.where(docs_df.doc_id < len(train_texts) - 5),
        min_counts,
        str(tmp_path / "model"),
    )

    scores = score_documents(
        docs_df, KatzModel.load(spark, str(tmp_path / "model"))
    ).collect()

    reference = ReferenceKatzModel(train_texts, min_counts)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert row[1:] == pytest.approx(reference.row(dict(rows)[row.doc_id]), rel=1e-9)
    for ngram in list(reference.grams(texts[-1], reference.order))[:100]:
        total = sum(
            reference.probability(ngram[:-1], word)
            for word in [*reference.words, "unknown"]
        )
        assert total == pytest.approx(1, abs=1e-9)


def test_ngrams_are_shuffled_in_bundles(spark, monkeypatch):
    row_counts = []

    def spy_written_to(path, df, options):
        written_df = written_to(path, df, options)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(frames, "written_to", spy_written_to)
    rng = random.Random(1)
    texts = [" ".join(rng.choices(string.ascii_lowercase, k=5000)) for _ in range(10)]
    docs_df = make_df(spark, list(enumerate(texts)))
    assert score_documents(docs_df, train_katz(docs_df)).count() == len(texts)
    assert max(row_counts) < 5000


def test_skewed_shards_are_split_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(katz, "SHARD_TOKENS", 50)
    original_balanced = katz._ShardLayout.balanced
    layouts = []
    rng = random.Random(2)
    texts = [
        f"{generate_zipf_text(rng, 2)} of the {generate_zipf_text(rng, 1)}"
        for _ in range(400)
    ]
    docs_df = make_df(spark, list(enumerate(texts)))

    def spy_balanced(*args):
        shards = original_balanced(*args)
        layouts.append(dict(shards.crowded))
        return shards

    monkeypatch.setattr(katz._ShardLayout, "balanced", spy_balanced)
    scores = score_documents(
        docs_df, train_katz(docs_df.where("doc_id < 300"))
    ).collect()

    assert len(layouts) == 3 and all(layouts)
    reference = ReferenceKatzModel(texts[:300], (1, 1))
    assert sorted(row.doc_id for row in scores) == list(range(len(texts)))
    for row in scores:
        assert row[1:] == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)


def test_counts_bigrams_and_trigrams_in_single_corpus_shuffle(spark, monkeypatch):
    monkeypatch.setattr(katz, "MAX_WAVES", 3)
    monkeypatch.setattr(katz, "MIN_WAVE_TOKENS", 100)
    monkeypatch.setattr(katz, "SHARD_TOKENS", 50)
    original_map_ngrams, calls = katz._map_ngrams, []

    def spy_map_ngrams(blocks, shards, wave, *args):
        if wave is not None:
            calls.append((wave, bool(shards.crowded)))
        return original_map_ngrams(blocks, shards, wave, *args)

    monkeypatch.setattr(katz, "_map_ngrams", spy_map_ngrams)
    rng = random.Random(4)
    texts = [
        f"{generate_zipf_text(rng, 2)} of the {generate_zipf_text(rng, 1)}"
        for _ in range(300)
    ] + [None] * 120
    model = train_katz(make_df(spark, list(enumerate(texts))))

    assert calls == [(0, True), (1, True), (2, True)]
    reference = ReferenceKatzModel(texts, (1, 1))
    for order in (2, 3):
        counts = Counter(
            ngram for text in texts for ngram in reference.grams(text, order)
        )
        expected = [
            (n, reference.probability(ngram[:-1], ngram[-1]))
            for ngram, n in counts.items()
        ]
        stored = model.ngrams(order).select("count", "probability").collect()
        assert np.array(sorted(stored)) == pytest.approx(
            np.array(sorted(expected)), rel=1e-9
        )
        weights = sorted(10**row.weight for row in model.weights(order).collect())
        contexts = {ngram[:-1] for ngram in counts}
        assert weights == pytest.approx(
            sorted(map(reference.weight, contexts)), rel=1e-9
        )


def test_bundles_round_trip_counts_above_int32_max():
    summary = katz.CountSummary(1, [[1 << 31, 1], [1, 1]], [katz.good_turing({})])
    columns = dict.fromkeys(["count", "end_count"], np.array([1 << 31]))
    table = bundles.concat_bundles(
        [bundles.pack_bundles(columns, np.zeros(1, np.int64), summary.types)], columns
    )
    assert bundles.unpack_bundles(table, summary.types) == columns


@pytest.mark.parametrize(
    ("bits", "width"), [(4, 3), (17, 3), (24, 3), (25, 4), (32, 4), (40, 6)]
)
def test_token_packing_round_trips_for_any_vocabulary_size(bits, width):
    token_ids = [0, (1 << bits) - 1, 1 << (bits - 1)]
    packed = katz._pack_tokens(np.array(token_ids))[0].as_buffer()
    assert len(packed) == width * len(token_ids)
    assert katz._unpack_tokens(packed, pa.array([1, 2])).tolist() == token_ids


@pytest.mark.parametrize("bits", [4, 22, 31, 50])
def test_ngram_keys_do_not_collide_for_large_vocabularies(bits):
    token_ids = np.random.default_rng(3).choice(
        [0, 1, (1 << bits) - 2, (1 << bits) - 1], (3, 500)
    )
    columns = {**dict(zip("abc", token_ids)), "count": np.ones(500, np.int64)}
    *key_columns, counts = bundles.sum_by_key(columns, "abc", "count").values()
    assert list(zip(zip(*key_columns), counts)) == sorted(
        Counter(zip(*token_ids)).items()
    )


def test_singleton_trigrams_are_not_pruned_by_default(spark):
    docs_df = make_df(spark, [(1, "a b c"), (2, "d b e"), (3, "a b e")])
    seen, _, unseen = sorted(
        score_documents(docs_df, train_katz(docs_df.where("doc_id < 3"))).collect()
    )
    # Each of the four trigrams has a discounted count of 0.5; only the first context occurs twice.
    assert seen.score == pytest.approx(math.log10(0.5 / 2 * 0.5**3))
    assert seen.score > unseen.score


def test_training_and_scoring_handle_empty_input(spark):
    model = train_katz(make_df(spark, []).limit(0), min_counts=[1])
    assert score_documents(make_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_documents(make_df(spark, []), model).collect() == []


def test_rejects_decreasing_min_counts(spark):
    with pytest.raises(ValueError):
        train_katz(make_df(spark, []), min_counts=(2, 1))


def test_query_excludes_held_out_fold_from_training(spark, corpus_dir):
    texts = {row["doc_id"]: row["text"] for row in read_corpus_rows(corpus_dir)}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], (1, 1)
    )
    rows = queries.katz_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.words.total(),
        )
        actual = row.n_tokens, row.n_known, row.base_score, row.score
        assert actual == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)

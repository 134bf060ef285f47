"""Test sequence packing with exact round trips. All conversations are synthetic."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from molharbor import llm
from molharbor.llm import SequenceLimits, queries
from molharbor.llm.packing import place_by_dot_product
from molharbor.llm.tokenizing import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_corpus_rows,
    make_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

TRICKY_TEXTS = [
    "It's ΟΔΟΣ, e\u0301 \u0301x İ 3.14",
    "a<|endoftext|>b <|ENDOFTEXT|> \u2003 \u00a0",
    "we'll  'll\n'S \x01 a\x01",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(queries.tokenizer_file()).read_text("utf-8"))


def ids_of(binary):
    return tuple(np.frombuffer(binary, "<u4").tolist())


def group_pieces(pieces, group_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups.values()


def assert_within_limits(limits, pieces):
    for sequence in group_pieces(pieces, "sequence_id", "offset"):
        assert len(sequence) <= limits.segments
        assert sum(piece.length for piece in sequence) <= limits.tokens
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = Encoder(path.read_text("utf-8"), 500)
    for texts in [
        [],
        TRICKY_TEXTS,
        [generate_text(1, 90)],
        [generate_text(2, 300)],
        EDGE_CASE_TEXTS,
        TRICKY_TEXTS,
    ]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aJIs.,' \n\x01\u030c\u0307é1<|", max_size=12), max_size=5))
def test_word_variants_match_reference_token_ids(encoder, encode, texts):
    actual = encoder.closed(pa.array(texts, pa.string()), 2).to_pylist()
    assert list(map(ids_of, actual)) == list(map(encode, texts))


def test_packs_complementary_examples_together():
    long_prompt = np.array([0] * 5 + [1])
    long_answer = np.ones(4)
    placements = place_by_dot_product(
        [long_prompt] * 5 + [long_answer] * 5, SequenceLimits(10, 4, 5)
    )
    assert np.bincount(placements[:, 4], placements[:, 2]).tolist() == [10] * 5


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.booleans(), min_size=1, max_size=8), min_size=1, max_size=20),
    st.integers(1, 4),
    st.none() | st.integers(0, 3),
)
def test_packs_each_token_once_within_limits(masks, segments, max_padding):
    limits = SequenceLimits(10, segments, max(1, *map(sum, masks)), max_padding)
    placements = place_by_dot_product([np.array(mask) for mask in masks], limits)
    tokens = [
        (item, start + n)
        for item, start, length, *_ in placements
        for n in range(length)
    ]
    assert sorted(tokens) == [
        (item, n) for item, m in enumerate(masks) for n in range(len(m))
    ]
    assert max_padding is not None or len(placements) == len(masks)
    _, _, lengths, loss_counts, sequence_ids, _ = placements.T
    assert loss_counts.sum() == sum(map(sum, masks))
    for weights, limit in (
        (lengths, 10),
        (None, segments),
        (loss_counts, limits.loss_tokens),
    ):
        assert np.bincount(sequence_ids, weights).max() <= limit


def test_edge_case_and_duplicate_documents_round_trip(spark, encode):
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, generate_text(1, 30_000)]
    rows = [
        *enumerate(texts),
        *[(7, "same row")] * 3,
        (None, "no ID"),
        (None, "nor here"),
    ]
    limits = SequenceLimits(64, 8, 64, max_padding=2)
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "token_ids", "loss_mask", "start", "pool"
    )
    packed_df = llm.pack_documents(docs_df, queries.tokenizer_file(), 2, limits)
    pieces = packed_df.collect()

    assert_within_limits(limits, pieces)
    examples = Counter(
        (example[0].doc_id, ids_of(b"".join(piece.token_ids for piece in example)))
        for example in group_pieces(pieces, "example_id", "start")
    )
    assert examples == Counter((doc_id, encode(text)) for doc_id, text in rows)
    assert packed_df.select("*").collect() == pieces
    assert get_physical_plan(packed_df.select("*")).count("hashpartitioning") == 1
    assert (
        llm.pack_documents(make_df(spark, []), queries.tokenizer_file(), 2).collect()
        == []
    )


def test_duplicate_examples_are_spread_across_pools_and_split_to_fill_sequences(spark):
    rows = [(1, bytes(4 * 51))] * 800 + [(2, None), (3, b"")]
    examples_df = make_df(spark, rows, "doc_id long, token_ids binary")
    pieces = llm.pack_examples(
        examples_df, SequenceLimits(100, 8, 100, 0), pools=4
    ).collect()
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in pieces)
    assert len(pool_sizes) == 4 and max(pool_sizes.values()) < 0.35 * len(pieces)
    assert sum(piece.length for piece in pieces) == 800 * 51
    assert len({piece.sequence_id for piece in pieces}) <= 408 + 4


def test_conversations_are_not_split_and_loss_covers_only_assistant_turns(
    spark, encode
):
    rng = random.Random(0)
    turns = [
        (conv_id, turn, role, generate_text(rng.random(), rng.randrange(8)))
        for conv_id in range(30)
        for turn, role in enumerate([None, "user", "assistant"])
    ]
    turns_df = make_df(
        spark,
        [*turns[::-1], turns[0], (None, 0, "user", "stray")],
        "conv_id long, turn int, role string, text string",
    )
    limits = SequenceLimits(150, 4, 40)
    examples_df = llm.conversation_examples(turns_df, queries.tokenizer_file(), 2)
    pieces_df = llm.pack_examples(examples_df, limits)
    assert_within_limits(limits, pieces_df.cache().collect())

    expected = defaultdict(tuple)
    for conv_id, _, role, text in turns:
        expected[conv_id] += tuple(
            (token, role == "assistant") for token in encode(text)
        )
    actual = []
    for sequence in llm.assemble_sequences(pieces_df, 150, pad_id=9).collect():
        tokens = list(zip(ids_of(sequence.token_ids), sequence.loss_mask, strict=True))
        n_tokens = sum(sequence.segment_lengths)
        assert tokens[n_tokens:] == [(9, 0)] * (
            0 if n_tokens.bit_count() == 1 else 150 - n_tokens
        )
        bounds = np.cumsum([0, *sequence.segment_lengths])
        actual += [tuple(tokens[a:b]) for a, b in zip(bounds, bounds[1:])]
    assert Counter(actual) == Counter(expected.values())


def test_sequence_packing_covers_all_tokens_with_low_padding(spark, corpus_dir, encode):
    token_ids = {
        row["doc_id"]: np.array(encode(row["text"]), "<u4")
        for row in read_corpus_rows(corpus_dir)
    }
    pieces = queries.sequence_packing(spark, corpus_dir).collect()
    doc_lengths = {
        p[-1].doc_id: p[-1].start + p[-1].length
        for p in group_pieces(pieces, "doc_id", "start")
    }
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for piece in pieces:
        assert piece.doc_tokens == doc_lengths[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sizes = [
        s[-1].offset + s[-1].length
        for s in group_pieces(pieces, "sequence_id", "offset")
    ]
    assert max(sizes) <= 4096 and len(sizes) < sum(sizes) / 4096 + 1.5

"""Tokenize documents and conversations with a ``tokenizers`` vocabulary file.

Token IDs are stored as binary values of little-endian unsigned 32-bit integers, the layout that a
training data loader memory-maps.
"""

from __future__ import annotations

import json
import os
from dataclasses import replace
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from molharbor.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
)
from molharbor.llm.frames import broadcast_with_class
from molharbor.llm.text import SPACE, Words, split_words, make_text_udf, text_slices

TOKEN_TYPE = "<u4"
TOKEN_BYTES = 4

# A worker clears its word cache once it exceeds this many token IDs, at roughly 100 MB.
MAX_CACHED_IDS = 10_000_000

_MARKER = b" \x01 "
_WORDS_PER_CALL = 200
_ASCII_CASE_BIT = ord("a") - ord("A")


class Encoder:
    """A tokenizer that caches the token IDs of each distinct word, if its vocabulary allows it.

    Vocabularies with an end-of-word suffix drop whitespace, so a text's IDs are the concatenation
    of its words' IDs. With any other vocabulary, texts are encoded whole. If a probe shows that
    'Word,' has the same IDs as 'word ,', such variants share cache entries.
    """

    def __init__(self, config_json: str, max_cached_ids: int = MAX_CACHED_IDS) -> None:
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = bool(
            json.loads(config_json)["model"].get("end_of_word_suffix")
        )
        self._max_remembered_ids = max_cached_ids
        self._forget()
        probes = [
            f"{letter.upper()}{letter}{punct}"
            for letter in ascii_letters
            for punct in ".,"
        ]
        probes += [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = split_words(pa.array(probes))
        probe_ids = [
            self._encode_each(form.spaced())[0]
            for form in (words, _normalize_words(words))
        ]
        self._shares_variants = np.array_equal(*probe_ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and each text's token count, which is 0 for null."""
        if not self._word_by_word:
            return self._encode_each(texts)
        words = split_words(texts)
        distinct_words, inverse = words.distinct()
        single_word_texts = replace(
            distinct_words, bounds=np.arange(len(distinct_words.starts))
        )
        word_forms = (
            _normalize_words(distinct_words)
            if self._shares_variants
            else single_word_texts
        )
        cache_indices = self._entries(word_forms)
        ids = self._ids[
            concat_ranges(self._starts[cache_indices], self._lengths[cache_indices])
        ]
        token_counts = run_sums(self._lengths[cache_indices], word_forms.bounds)
        starts = lengths_to_offsets(token_counts)[inverse]
        lengths = token_counts[inverse]
        return ids[concat_ranges(starts, lengths)], run_sums(
            lengths, words.bounds, np.int64
        )

    def closed(self, texts: pa.Array, eos_id: int) -> pa.Array:
        """Return each text's token IDs with ``eos_id`` appended, as binary values."""
        ids, lengths = self.encode(texts)
        return to_binary_array(
            np.insert(ids, np.cumsum(lengths), eos_id), lengths_to_offsets(lengths + 1)
        )

    def _entries(self, words: Words) -> np.ndarray:
        """Return each word's cache index, after encoding and inserting any cache misses."""
        if len(self._ids) > self._max_remembered_ids:
            self._forget()
        hashes, indices, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = positions == len(self._hashes)
        is_miss[~is_miss] = self._hashes[positions[~is_miss]] != hashes[~is_miss]
        ids, lengths = self._encode_words(words.joined(indices[is_miss], 1))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        starts = len(self._ids) + lengths_to_offsets(lengths)[:-1]
        self._starts = np.insert(self._starts, positions[is_miss], starts)
        self._lengths = np.insert(self._lengths, positions[is_miss], lengths)
        self._ids = np.concatenate([self._ids, ids])
        return (positions + np.cumsum(is_miss) - is_miss)[inverse]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode like ``_encode_each``, but batch words into one text with a sentinel after each.

        Falls back to encoding words individually unless the sentinel ID occurs exactly once per
        word.
        """
        sentinel_ids, _ = self._encode_each(pa.array([_MARKER]))
        results = []
        for start in range(0, max(len(words), 1), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, _ = self._encode_each(
                pa.array([_MARKER.join([*batch.to_pylist(), b""])])
            )
            ends = np.flatnonzero(np.isin(ids, sentinel_ids))
            if len(sentinel_ids) == 1 and len(ends) == len(batch):
                results.append((np.delete(ids, ends), np.diff(ends, prepend=-1) - 1))
            else:
                results.append(self._encode_each(batch))
        ids, lengths = map(np.concatenate, zip(*results))
        return ids, lengths

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core, and each extra thread adds memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        texts = texts.cast(pa.binary()).fill_null(b"")
        ids, lengths = [np.empty(0, TOKEN_TYPE)], []
        for row_slice in text_slices(texts, 1 << 16):
            strings = [
                text.decode(errors="replace") for text in texts[row_slice].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), TOKEN_TYPE))
            lengths += map(len, ids_per_text)
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _forget(self) -> None:
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, TOKEN_TYPE)
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)


def _normalize_words(words: Words) -> Words:
    """Lowercase each word's first letter and split off a trailing period or comma.

    Returns one text per input word. Both changes apply only next to ASCII characters, where no
    Unicode rule can interfere.
    """
    data = words.data.copy()
    first_pos = words.starts[:-1]
    last_pos = words.starts[1:] - 2
    is_capital = (data[first_pos] - ord("A") < 26) & (data[first_pos + 1] < 128)
    data[first_pos[is_capital]] |= _ASCII_CASE_BIT
    follows_letter = (data[last_pos - 1] | _ASCII_CASE_BIT) - ord("a") < 26
    has_punct = follows_letter & np.isin(data[last_pos], list(b".,"))
    data = np.insert(data, last_pos[has_punct], SPACE)
    return Words(
        data,
        np.append(0, np.flatnonzero(data == SPACE) + 1),
        lengths_to_offsets(has_punct + 1),
    )


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast[Encoder]:
    """Load the tokenizer on the driver and broadcast it, so executors do not need the file."""
    return broadcast_with_class(spark, Encoder(Path(tokenizer_file).read_text("utf-8")))


def conversation_examples(
    turns: DataFrame, tokenizer_file: str, eos_id: int, target_role: str = "assistant"
) -> DataFrame:
    """Build one training example per conversation from (``conv_id``, ``turn``, ``role``, ``text``).

    An example has the ``conv_id`` as its ``doc_id``, the ``token_ids`` of its turns in order, each
    terminated by ``eos_id``, and a ``loss_mask`` with one byte per token that is 1 in the turns of
    ``target_role``. Turns with a null ``conv_id`` are dropped, and the rest are deduplicated. Null
    turn numbers sort first, and ties are broken by token IDs.
    """
    encoder = broadcast_encoder(turns.sparkSession, tokenizer_file)
    ids = make_text_udf(lambda t: encoder.value.closed(t, eos_id), "binary")(
        "text"
    ).alias("ids")
    loss_flag = F.when(F.col("role") == target_role, "01").otherwise("00").alias("flag")
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", ids, loss_flag
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "ids", "flag"))).alias(
        "turns"
    )
    hex_ids = F.transform("turns", lambda turn: F.hex(turn.ids))
    hex_masks = F.transform(
        "turns",
        lambda turn: F.repeat(
            turn.flag, (F.length(turn.ids) / TOKEN_BYTES).cast("int")
        ),
    )
    return (
        turns.groupBy(F.col("conv_id").alias("doc_id"))
        .agg(sorted_turns)
        .select(
            "doc_id",
            F.unhex(F.array_join(hex_ids, "")).alias("token_ids"),
            F.unhex(F.array_join(hex_masks, "")).alias("loss_mask"),
        )
    )

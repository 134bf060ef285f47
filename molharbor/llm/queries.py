"""Queries that run each corpus operator on a full table with its production settings.

Every query takes ``(spark, data_dir)``. Results that can be expressed in SQL also have a DuckDB
reference query in this module.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor.errors import MolharborError
from molharbor.llm.embedding_dedup import embedding_groups
from molharbor.llm.katz import score_documents, train_katz
from molharbor.llm.language import identify_languages, train_language_model
from molharbor.llm.licenses import scan_licenses
from molharbor.llm.mixing import Mixture, with_copies
from molharbor.llm.packing import SequenceLimits, pack_documents
from molharbor.llm.search import build_index, top_k
from molharbor.llm.simhash import simhash_groups
from molharbor.llm.substrings import remove_repeats
from molharbor.llm.text import word_count
from molharbor.llm.urls import judge_urls, url_rules
from molharbor.sources.tables import read_table
from molharbor.storage import checkpoint, scratch_folder

REPEAT_WINDOW = 35
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.9
MIXTURE = Mixture(weights=(5, 2, 1), budget=1.5, max_repeats=2)
SEQUENCE_LIMITS = SequenceLimits(
    tokens=4096, segments=128, loss_tokens=4096, max_padding=64
)
TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2

# (label, phrase) pairs for explicit license mentions.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Each URL rule is a host suffix followed by a path prefix.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def tokenizer_file(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MolharborError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}."
        )
    return os.path.join(directory, TOKENIZER_NAME)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = remove_repeats(docs, REPEAT_WINDOW)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_words", "n_removed", digest)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document explicitly mentions or quotes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, phrases=LICENSE_PHRASES).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=5)
    with scratch_folder(spark, "katz-model") as model_dir:
        model = train_katz(docs.where(~held_out), folder=model_dir)
        scores = score_documents(docs, model)
    train_tokens = F.lit(model.summary.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = train_language_model(docs.where(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    return piece_manifest(
        pack_documents(docs, tokenizer_file(), END_ID, SEQUENCE_LIMITS)
    )


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with token IDs replaced by a checksum and ``extra_cols`` appended."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document adds to the mixture, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    sizes = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    mixed = with_copies(sizes, MIXTURE, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule and verdict for each page URL. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)).drop("url")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top five matches of each vector whose ID is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(
        build_index(vectors, scale=256), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def _in_fold(fold: int, folds: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold).alias("held_out")


_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

KEPT_WORDS_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
),
repeats AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

LICENSE_MENTIONS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        {_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
),
runs AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING) AS run
    FROM words
),
mentions AS (
    SELECT doc_id, place, label FROM runs
    JOIN (VALUES {", ".join(map(str, LICENSE_PHRASES))}) AS phrases(label, phrase)
        ON starts_with(run, phrase || ' ')
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT *, split_part(rule, '/', 1) AS rule_host, rule[instr(rule, '/'):] AS rule_path FROM (
        SELECT unnest({list(ALLOWED_URLS)}) AS rule, 'allow' AS verdict
        UNION ALL SELECT unnest({list(BLOCKED_URLS)}), 'block'
    )
),
rests AS (
    SELECT page_id, CASE WHEN contains(url, '://')
        THEN split_part(split_part(url[instr(url, '://') + 3:], '?', 1), '#', 1) ELSE '' END AS rest
    FROM pages
),
places AS (
    SELECT page_id, {_LOWER_SQL.format("split_part(rest, '/', 1)")} AS host,
        rest[length(split_part(rest, '/', 1)) + 1:] AS path
    FROM rests
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BEST_MATCHES_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

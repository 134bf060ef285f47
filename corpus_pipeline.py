"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is checkpointed to Parquet and
read back as the next stage's ``docs``, so losing an executor never recomputes an earlier stage.
Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molharbor import VersionedTable, build_session, llm
from molharbor.llm import queries as production
from molharbor.llm.frames import wrap_rows, unwrap_rows
from molharbor.sources.tables import read_table
from molharbor.storage import make_output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents rejected by a language ID model trained on the input's labels.

    Documents whose text is null or contains no letters are always dropped. If no document is
    labeled, the result is empty.
    """
    predictions = llm.identify_languages(
        wrap_rows(docs, "text"), llm.train_language_model(docs)
    )
    return unwrap_rows(predictions.where(~F.col("rejected")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID in each near-duplicate group."""
    return llm.drop_simhash_duplicates(
        docs, production.SHINGLE_WORDS, production.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove remaining duplicate passages and update ``n_chars``.

    Documents with all their words removed are dropped. Documents with no words removed pass
    through unchanged, even if they are empty.
    """
    wrapped = wrap_rows(docs, "doc_id", "text")
    wrapped = wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduped = llm.remove_repeats(wrapped, production.REPEAT_WINDOW)
    is_unchanged = F.col("n_removed") == 0
    deduped = deduped.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    return unwrap_rows(deduped.withColumn("n_chars", n_chars), "text", "n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source toward its target weight. Copies keep the original ID."""
    return llm.mix_sources(docs, production.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack every row. ``example_id`` distinguishes copies of the same document."""
    tokenizer = production.tokenizer_file()
    pieces = llm.pack_documents(
        docs, tokenizer, production.END_ID, production.SEQUENCE_LIMITS
    )
    return production.piece_manifest(pieces, "example_id", "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir`` and return the packed pieces.

    Each stage publishes a versioned Parquet table under ``output_dir``, which defaults to a new
    directory in shared storage. A stage is skipped if it has already published output for the same
    input files.
    """
    output_dir = output_dir or make_output_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output_dir}/{name}")
        lineage = {
            "input": sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest()
        }
        if table.latest().note != lineage:
            table.publish(stage(spark, docs, data_dir), note=lineage)
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)

"""Pipeline that converts raw documents into a tokenized training mix.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. The first stage
drops null and empty texts; the second drops duplicate rows and rows with a null id. Empty input produces empty
output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from timepoint.llm.bpe import WordBpe
from timepoint.llm.exact_dedup import drop_exact_duplicates
from timepoint.llm.language import drop_rejected, train_language_model
from timepoint.llm.mixing import plan_mix
from timepoint.llm.near_dedup import drop_near_duplicates
from timepoint.llm.queries import TRAINING_MIX_CONFIG, WORD_BPE_FILE, vocabulary_path
from timepoint.llm.tables import materialize_and_free_shuffles
from timepoint.session import build_session
from timepoint.sources.scratch import scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents and drop those with no letters or a clearly unknown language."""
    return drop_rejected(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts with no words are all retained."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the training mix. Null is treated as a separate source."""
    return plan_mix(docs, TRAINING_MIX_CONFIG).take(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as 32-bit token ids in ``token_bytes`` and hash the decoded text."""
    bpe = WordBpe.from_file(vocabulary_path(WORD_BPE_FILE))
    return (
        bpe.round_trip(docs, write_ids=True)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

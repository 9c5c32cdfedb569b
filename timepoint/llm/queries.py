"""Named queries that run the corpus operators on a directory containing the documents, labels and embeddings tables.

Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from timepoint.llm.bpe import WordBpe
from timepoint.llm.exact_dedup import find_duplicates
from timepoint.llm.language import identify_language, train_language_model
from timepoint.llm.licenses import find_licenses
from timepoint.llm.mixing import MixConfig, plan_mix
from timepoint.llm.near_dedup import find_near_duplicates
from timepoint.llm.neighbours import nearest_neighbours
from timepoint.llm.secrets import find_secrets
from timepoint.llm.token_counts import UnigramModel, count_tokens

TRAINING_MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document."""
    return find_near_duplicates(_read_table(spark, data_dir, "documents")).drop(
        "digest"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = _read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's secret spans, with counts by kind and a digest of the pattern-based findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(
        _read_table(spark, data_dir, "documents"),
        vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir),
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those whose id is a multiple of ``query_every``."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        _read_table(spark, data_dir, "documents"), TRAINING_MIX_CONFIG
    ).usage()


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the unigram model."""
    model = UnigramModel.from_sentencepiece(vocabulary_path(PIECES_FILE, tokenizer_dir))
    return count_tokens(_read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "n_pre_tokens", "n_tokens"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    bpe = WordBpe.from_file(vocabulary_path(WORD_BPE_FILE, tokenizer_dir))
    return bpe.round_trip(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        sha2("token_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-duplicate group of each document, ignoring whitespace differences."""
    duplicates = find_duplicates(_read_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices detected in each document and their locations."""
    return find_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Resolve the path to a tokenizer's vocabulary file."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory, name)


def sql_definition(name: str) -> str:
    """Return the equivalent DuckDB SQL for the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold

"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    min_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from timepoint.llm.text import text_or_empty, use_small_buffers
from timepoint.sources.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark delete its shuffle files, which retries no longer need."""
    use_small_buffers(df.sparkSession)
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit; larger DataFrames use a shuffle join.

    Expects a materialized DataFrame with a few numeric columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.filter(col("doc_id").isNotNull())


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` appears in ``ids``."""
    return df.join(
        broadcast_if_small(
            materialize_and_free_shuffles(ids.select("doc_id").distinct())
        ),
        "doc_id",
        "left_semi",
    )


def sha256(value: Column) -> Column:
    """Return the SHA-256 digest as 32 raw bytes."""
    return unhex(sha2(value, 256))


def select_kept_rows(
    docs: DataFrame, digest: Column, decisions: DataFrame
) -> DataFrame:
    """Deterministically select one row of ``docs`` per (``doc_id``, ``digest``) marked ``kept`` in ``decisions``.

    ``decisions`` must cover every row with a non-null id. Rows with a unique id are filtered by an anti-join on the id
    alone. Only rows with duplicate ids are rehashed and grouped.
    """
    decisions = materialize_and_free_shuffles(
        decisions.select("doc_id", "digest", "kept")
    )
    id_stats = decisions.groupBy("doc_id").agg(
        count("*").alias("n_rows"), bool_or("kept").alias("kept")
    )
    dropped_or_duplicate_ids = materialize_and_free_shuffles(
        id_stats.filter(~col("kept") | (col("n_rows") > 1))
    )
    duplicate_ids = dropped_or_duplicate_ids.filter("kept")

    packed = docs.select(
        col("doc_id").cast("long"), digest.alias("digest"), struct("*").alias("row")
    )
    result = packed.filter(col("doc_id").isNotNull()).join(
        broadcast_if_small(dropped_or_duplicate_ids), "doc_id", "left_anti"
    )
    if not duplicate_ids.isEmpty():
        canonical_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = (
            filter_by_ids(packed, duplicate_ids)
            .groupBy("doc_id", "digest")
            .agg(canonical_row.alias("row"))
        )
        result = result.unionByName(
            deduplicated.join(
                decisions.filter("kept"), ["doc_id", "digest"], "left_semi"
            )
        )
    return result.select("row.*")

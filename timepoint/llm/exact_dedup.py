"""Exact deduplication using a minimal perfect hash index of previously seen digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Digests of new
documents are looked up in the history index, and unmatched documents are grouped by digest. Every candidate duplicate
is then compared byte for byte with its canonical document, so a hash collision never drops a distinct text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_replace,
)

from timepoint.llm.perfect_hash import DigestIndex
from timepoint.llm.tables import (
    select_texts_with_id,
    select_kept_rows,
    materialize_and_free_shuffles,
    sha256,
    filter_by_ids,
)
from timepoint.llm.text import text_or_empty

# Maps a normalised text to a 32-byte digest.
DigestFunction = Callable[[Column], Column]

# Matches whitespace runs that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised_text() -> Column:
    """Return the text column with each whitespace run collapsed to one space."""
    return regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_duplicates(
    docs: DataFrame, max_history_id: int | None = None, digest: DigestFunction = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

    ``keep_id`` is the smallest id with the same text. Documents with ids up to ``max_history_id`` (by default the mean
    id) are indexed as history; this cutoff does not affect the result. Null and empty texts are equal. Duplicate rows
    are each returned and counted. Rows with a null id are dropped, empty input returns no rows, and other columns are
    ignored.
    """
    fingerprints = _compute_fingerprints(docs, digest)
    cutoff_id = (
        fingerprints.agg(avg("doc_id")).first()[0]
        if max_history_id is None
        else max_history_id
    )
    history = fingerprints.filter(col("doc_id") <= cutoff_id)
    new_docs = fingerprints.filter(col("doc_id") > cutoff_id)
    # History rows get their canonical ids from the index, so only new documents can start a new group.
    probes = history.select("digest", lit(None).alias("doc_id")).unionByName(new_docs)
    assigned = materialize_and_free_shuffles(
        fingerprints.join(
            _resolve_keep_ids(probes, DigestIndex.build(history)), "digest"
        )
    )
    verified = _resolve_hash_collisions(assigned, select_texts_with_id(docs), digest)
    group_sizes = materialize_and_free_shuffles(
        verified.groupBy("digest", "keep_id")
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return verified.join(group_sizes, ["digest", "keep_id"], "left").select(
        "doc_id",
        "keep_id",
        coalesce("group_size", lit(1)).alias("group_size"),
        (col("doc_id") == col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest id for each distinct text, unchanged. Rows with a null id are dropped."""
    return select_kept_rows(docs, sha256(normalised_text()), find_duplicates(docs))


def build_history_index(history: DataFrame) -> DigestIndex:
    """Build a reusable digest index of a corpus for deduplicating later batches."""
    return DigestIndex.build(_compute_fingerprints(history, sha256))


def match_new_documents(
    new_docs: DataFrame, history: DataFrame, index: DigestIndex
) -> DataFrame:
    """Return ``doc_id`` and ``keep_id`` for each new document with a non-null id.

    Ids must not already exist in ``history``. Matches in the history take precedence over matches among new documents.
    """
    fingerprints = _compute_fingerprints(new_docs, sha256)
    assigned = materialize_and_free_shuffles(
        fingerprints.join(_resolve_keep_ids(fingerprints, index), "digest")
    )
    texts = select_texts_with_id(history).unionByName(select_texts_with_id(new_docs))
    return _resolve_hash_collisions(assigned, texts, sha256).select("doc_id", "keep_id")


def _compute_fingerprints(docs: DataFrame, digest: DigestFunction) -> DataFrame:
    return materialize_and_free_shuffles(
        select_texts_with_id(docs).select(
            "doc_id", digest(normalised_text()).alias("digest")
        )
    )


def _resolve_keep_ids(fingerprints: DataFrame, index: DigestIndex) -> DataFrame:
    """Return each digest's ``keep_id``. Duplicates are combined before the shuffle, so a digest is looked up once."""
    groups = fingerprints.groupBy("digest").agg(F.min("doc_id").alias("first_arrival"))
    return materialize_and_free_shuffles(
        index.look_up(groups).select(
            "digest", coalesce("winner", "first_arrival").alias("keep_id")
        )
    )


def _resolve_hash_collisions(
    assigned: DataFrame, texts: DataFrame, digest: DigestFunction
) -> DataFrame:
    """Compare duplicates with their canonical documents and regroup mismatches by text. No other text is shuffled."""
    duplicates = assigned.filter(col("doc_id") != col("keep_id")).distinct()
    candidate_texts = filter_by_ids(
        texts, duplicates.select(explode(array("doc_id", "keep_id")).alias("doc_id"))
    )
    normalised = candidate_texts.select("doc_id", normalised_text().alias("text"))
    hashed_texts = materialize_and_free_shuffles(
        normalised.withColumn("digest", digest(col("text"))).distinct()
    )
    collisions = materialize_and_free_shuffles(
        duplicates.join(hashed_texts, ["doc_id", "digest"])
        .join(
            hashed_texts.toDF("keep_id", "winner_text", "digest"), ["keep_id", "digest"]
        )
        .filter(col("text") != col("winner_text"))
        .select("doc_id", "digest", "text")
    )
    if collisions.isEmpty():
        return assigned
    canonical_ids = materialize_and_free_shuffles(
        collisions.groupBy("text").agg(F.min("doc_id").alias("own_id"))
    )
    regrouped = (
        collisions.join(canonical_ids, "text")
        .groupBy("doc_id", "digest")
        .agg(F.min("own_id").alias("own_id"))
    )
    corrected = assigned.join(regrouped, ["doc_id", "digest"], "left")
    return materialize_and_free_shuffles(
        corrected.select(
            "doc_id", "digest", coalesce("own_id", "keep_id").alias("keep_id")
        )
    )

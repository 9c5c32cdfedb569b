"""Near-duplicate detection using SuperMinHash, LSH banding, verification on full shingle sets, and union-find.

Documents that share a band hash to the same bucket. The resulting groups are the same as from comparing all pairs in
every bucket, but the pairs are never enumerated:

1. Identical texts are deduplicated before bucketing.
2. Each member is compared with its bucket's first member, which resolves most buckets in linear time.
3. A bucket whose other members still span multiple groups is split into tiles of bounded size. A task compares only
   members of different groups, and returns only the edges that merge two groups.

Boilerplate fills buckets with unrelated documents. Before such a bucket is tiled, members are pruned if too few of
their shingles occur in other groups to reach the similarity threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from timepoint.llm import superminhash
from timepoint.llm.arrays import lengths_to_offsets, row_sums
from timepoint.llm.tables import (
    select_texts_with_id,
    select_kept_rows,
    materialize_and_free_shuffles,
    sha256,
    filter_by_ids,
)
from timepoint.llm.text import annotate, text_or_empty, release_memory_after
from timepoint.operators.components import connected_components

# Per-document tile overhead in shingles, and the ``n_stray_blocks`` threshold at which a bucket counts as large.
_ROW_OVERHEAD = 256
_LARGE_BUCKET_BLOCKS = 8
# Shingle hashes and their candidate signature values use about 40x the text size in memory.
_SHINGLE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 32 bands of 4 values, the probability that a pair shares no band is about 5e-6 at exactly 75% Jaccard
    similarity and 5e-8 at 80%. A tile holds two blocks of about ``block_shingles`` shingles each.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_values: int = 4
    block_shingles: int = 1 << 16

    def links(self, overlap, size_a, size_b):
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.min_percent * (size_a + size_b - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``digest`` for each row.

    ``component_id`` is the smallest id in the row's group. Null texts and texts without words never match. Duplicate
    rows are each returned, and rows with the same id belong to the same group. Rows with a null id are dropped, and
    empty input returns no rows. Texts are compared in full regardless of length, and other columns are ignored.
    """
    texts = select_texts_with_id(docs)
    compute_buckets = partial(_compute_lsh_buckets, similarity)
    bucketed = annotate(
        texts,
        lambda: compute_buckets,
        "n_shingles long, buckets array<long>",
        _SHINGLE_BATCH_BYTES,
    )
    fingerprints = materialize_and_free_shuffles(
        bucketed.withColumn("digest", sha256(col("text"))).drop("text")
    )
    canonical_docs = materialize_and_free_shuffles(
        fingerprints.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("original"), first("buckets").alias("buckets"))
    )
    with_canonical_ids = fingerprints.drop("buckets").join(
        canonical_docs.select("digest", "original"), "digest", "left"
    )

    members = _find_candidate_buckets(canonical_docs)
    candidates = materialize_and_free_shuffles(
        filter_by_ids(texts, members)
        .withColumn("text", col("text").cast("binary"))
        .distinct()
    )
    edges = materialize_and_free_shuffles(
        _link_to_first_members(members, candidates, similarity)
    )
    edges = edges.unionByName(
        materialize_and_free_shuffles(
            _link_within_tiles(members, _assign_groups(edges), candidates, similarity)
        )
    )
    exact_edges = (
        with_canonical_ids.filter(col("doc_id") != col("original"))
        .select("original", "doc_id")
        .toDF("a", "b")
    )

    component = coalesce("group", "doc_id")
    return fingerprints.join(
        _assign_groups(edges.unionByName(exact_edges)), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged. Rows with a null id are dropped."""
    return select_kept_rows(
        docs, sha256(text_or_empty()), find_near_duplicates(docs, similarity)
    )


def _compute_lsh_buckets(
    similarity: SimilarityConfig, texts: pa.Array
) -> dict[str, object]:
    hashes, offsets = superminhash.shingle_hashes(texts, similarity.shingle_words)
    signatures = superminhash.compute_signatures(
        hashes, offsets, similarity.bands * similarity.band_values
    )
    return {
        "n_shingles": np.diff(offsets),
        "buckets": list(superminhash.band_keys(signatures, similarity.bands)),
    }


def _find_candidate_buckets(canonical_docs: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, each with its bucket's size and ``first`` (smallest) id."""
    entries = canonical_docs.select(
        explode("buckets").alias("bucket"),
        col("original").alias("doc_id"),
        "n_shingles",
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), count("*").alias("n_members")
    )
    return materialize_and_free_shuffles(
        entries.join(
            materialize_and_free_shuffles(buckets.filter(col("n_members") > 1)),
            "bucket",
        )
    )


def _assign_groups(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to its ``group``, the smallest id in its connected component."""
    labels = connected_components(edges)
    min_ids = materialize_and_free_shuffles(
        labels.groupBy("component").agg(F.min("node").alias("group"))
    )
    return materialize_and_free_shuffles(
        labels.join(min_ids, "component").select(col("node").alias("doc_id"), "group")
    )


def _link_to_first_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, shingles_a = None, set()
        for batch in release_memory_after(batches):
            is_similar = []
            for text_a, text_b in zip(batch["text_a"], batch["text_b"]):
                if text_a != last_text:
                    last_text = text_a
                    shingles_a = superminhash.extract_shingles(
                        text_a.as_py(), similarity.shingle_words
                    )
                shingles_b = superminhash.extract_shingles(
                    text_b.as_py(), similarity.shingle_words
                )
                is_similar.append(
                    bool(shingles_a)
                    and similarity.links(
                        len(shingles_a & shingles_b), len(shingles_a), len(shingles_b)
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = (
        members.filter(col("doc_id") != col("first"))
        .select("first", "doc_id")
        .toDF("a", "b")
        .distinct()
    )
    with_texts = pairs.join(texts.toDF("b", "text_b"), "b").join(
        texts.toDF("a", "text_a"), "a"
    )
    return with_texts.mapInArrow(verify_pairs, "a long, b long")


def _link_within_tiles(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    unchecked = members.filter((col("doc_id") != col("first")) & (col("n_members") > 2))
    grouped = unchecked.join(groups, "doc_id", "left").withColumn(
        "group", coalesce("group", "doc_id")
    )
    with_blocks = _assign_blocks(grouped, similarity)
    is_large_bucket = col("n_stray_blocks") >= _LARGE_BUCKET_BLOCKS
    if not with_blocks.filter(is_large_bucket).isEmpty():
        merge_candidates = filter_by_ids(
            with_blocks.filter(is_large_bucket),
            _filter_merge_candidates(
                with_blocks.filter(is_large_bucket), texts, similarity
            ),
        )
        with_blocks = _assign_blocks(
            with_blocks.filter(~is_large_bucket).unionByName(merge_candidates),
            similarity,
        )

    is_outside_main_group = col("block") < col("n_stray_blocks")
    n_paired_blocks = col("n_stray_blocks") + when(
        is_outside_main_group, col("n_main_blocks")
    ).otherwise(0)
    tiles = (
        with_blocks.join(texts, "doc_id")
        .withColumn(
            "partner", explode(sequence(lit(0).cast("long"), n_paired_blocks - 1))
        )
        .select(
            "bucket",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            "block",
            "group",
            "text",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_cross_group_edges(tile, similarity)

    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        find_tile_edges, "a long, b long"
    )


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Hash-partition the members of multi-group buckets into blocks, and drop duplicate buckets.

    In a large bucket the largest (main) group gets dedicated blocks, which need not be compared with each other. The
    remaining members fill the first blocks. Buckets with identical members are detected by ``roster``, the sum of
    their id hashes.
    """
    members = materialize_and_free_shuffles(
        members.select("bucket", "doc_id", "n_shingles", "group")
    )
    group_stats = members.groupBy("bucket", "group").agg(
        F.sum(col("n_shingles") + _ROW_OVERHEAD).alias("weight"),
        F.sum(xxhash64("doc_id").cast("decimal(20)")).alias("roster"),
    )
    multi_group_buckets = (
        group_stats.groupBy("bucket")
        .agg(
            F.max(struct("weight", "group")).alias("main"),
            F.sum("weight").alias("weight"),
            F.sum("roster").alias("roster"),
        )
        .filter(col("main.weight") < col("weight"))
        .groupBy("roster", "weight", "main")
        .agg(F.min("bucket").alias("bucket"))
    )
    main_weight = when(
        col("main.weight") > similarity.block_shingles / 2, col("main.weight")
    ).otherwise(0)
    layout = multi_group_buckets.select(
        "bucket",
        when(main_weight > 0, col("main.group")).alias("main_group"),
        ceil(main_weight / similarity.block_shingles).alias("n_main_blocks"),
        ceil((col("weight") - main_weight) / similarity.block_shingles).alias(
            "n_stray_blocks"
        ),
    )
    id_hash = xxhash64("doc_id")
    block = when(
        col("group") == col("main_group"),
        col("n_stray_blocks") + pmod(id_hash, col("n_main_blocks")),
    ).otherwise(pmod(id_hash, col("n_stray_blocks")))
    return materialize_and_free_shuffles(
        members.join(materialize_and_free_shuffles(layout), "bucket").withColumn(
            "block", block
        )
    )


def _filter_merge_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other groups to match. No other member can merge two groups."""

    def hash_shingles(batch: pa.Array) -> dict[str, object]:
        hashes, offsets = superminhash.shingle_hashes(batch, similarity.shingle_words)
        return {"hashes": np.split(hashes.view(np.int64), offsets[1:-1])}

    documents = texts.join(members.select("doc_id", "group").distinct(), "doc_id")
    doc_shingles = annotate(
        documents, lambda: hash_shingles, "hashes array<long>", _SHINGLE_BATCH_BYTES
    ).select(
        "doc_id",
        "group",
        size("hashes").alias("size"),
        explode("hashes").alias("shingle"),
    )
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg((F.min("group") < F.max("group")).alias("common"))
        .filter("common")
    )
    counts = (
        doc_shingles.join(materialize_and_free_shuffles(shared_shingles), "shingle")
        .groupBy("doc_id", "size")
        .count()
    )
    return counts.filter(similarity.links(col("count"), col("size"), col("count")))


def _find_cross_group_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare the two blocks of a tile and return the edges that merge different groups."""
    shingle_to_id: dict[tuple[bytes, ...], int] = {}
    shingle_sets = [
        np.array(
            [
                shingle_to_id.setdefault(shingle, len(shingle_to_id))
                for shingle in shingles
            ],
            np.intp,
        )
        for shingles in (
            superminhash.extract_shingles(text.as_py(), similarity.shingle_words)
            for text in tile["text"]
        )
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets)
    offsets = lengths_to_offsets(sizes)
    group = tile["group"].to_numpy().copy()
    block = tile["block"].to_numpy()
    in_low, in_high = (
        (block == tile[side][0].as_py()) & (sizes > 0) for side in ("low", "high")
    )

    edges = []
    shingle_mask = np.zeros(len(shingle_to_id), np.int32)
    for row in np.flatnonzero(in_low):
        in_high[row] = False
        is_candidate = (
            in_high
            & (group != group[row])
            & similarity.links(np.minimum(sizes, sizes[row]), sizes, sizes[row])
        )
        if not is_candidate.any():
            continue
        shingle_mask[shingle_sets[row]] = 1
        overlap = row_sums(shingle_mask.take(shingle_ids), offsets).astype(np.int64)
        shingle_mask[shingle_sets[row]] = 0
        for other_group in np.unique(
            group[is_candidate & similarity.links(overlap, sizes, sizes[row])]
        ):
            edges.append((group[row], other_group))
            group[group == other_group] = group[row]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])

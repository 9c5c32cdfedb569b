"""Approximate nearest neighbours by cosine similarity, using multiprobe cross-polytope LSH with exact reranking.

Adjacent buckets of a hash table form a cell. A cell's vectors are cogrouped with the queries that probe it, and each
task returns only the top matches per query, so the full set of candidate pairs is never shuffled. Skewed cells are
split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
    zeroifnull,
)

from timepoint.llm.arrays import (
    blocks,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)
from timepoint.llm.cross_polytope import CrossPolytopeHash
from timepoint.llm.tables import broadcast_if_small, materialize_and_free_shuffles

_CELL_BITS = 8
_VALUES_PER_BATCH = 1 << 20
# Matrix multiplication may round differently across tasks, so it is only used to select candidates. Any candidate
# above or within this tolerance of the k-th best score is rescored pairwise.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Index and probing parameters for nearest neighbour search.

    Buckets hold about ``bucket_rows`` vectors regardless of dataset size. The probe count is tuned to the minimum that
    reaches ``target_recall`` on a sample of ``tuning_queries`` queries, using brute-force search as ground truth.
    """

    tables: int = 12
    bucket_rows: int = 32
    target_recall: float = 0.97
    tuning_queries: int = 128
    tile_rows: int = 16_384
    tile_queries: int = 2_048
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. If there are fewer than ``k`` candidates, all are returned. Rows are dropped if the id is null
    or the vector is null, zero or has a null or non-finite component. Shorter vectors are zero-padded. Duplicate ids
    are deduplicated, keeping the best score. The result is empty if either input is empty.
    """
    corpus, queries = _prepare_inputs(vectors, queries, k)
    n_rows = corpus.count()
    if not n_rows or queries.isEmpty():
        return _brute_force_search(corpus, queries, k, config)
    dimensions = corpus.union(queries).agg(F.max(size("embedding"))).first()[0]
    bits = max(1, round(math.log2(n_rows / config.bucket_rows)))
    lsh = CrossPolytopeHash(dimensions, bits, config.tables, config.seed)

    probes = _build_probes(
        queries, lsh, _tune_probe_count(corpus, queries, k, lsh, config)
    )
    results = materialize_and_free_shuffles(
        _search_cells(_build_index(corpus, lsh), probes, k, config)
    )
    complete_ids = results.filter(col("rank") == k).select(
        col("query_id").alias("vec_id")
    )
    fallback_queries = materialize_and_free_shuffles(
        queries.join(complete_ids, "vec_id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return results
    return results.join(complete_ids.toDF("query_id"), "query_id").unionByName(
        _brute_force_search(corpus, fallback_queries, k, config)
    )


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Like :func:`nearest_neighbours`, but compare every query with every vector using blockwise brute force."""
    return _brute_force_search(*_prepare_inputs(vectors, queries, k), k, config)


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if ``ground_truth`` is empty."""
    matched = ground_truth.join(
        results.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return matched.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _prepare_inputs(
    vectors: DataFrame, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Filter and materialize the inputs. Identical vectors tie, so only their ``k + 1`` smallest ids are needed."""
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    corpus = (
        _filter_valid_vectors(vectors)
        .withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    return materialize_and_free_shuffles(corpus), materialize_and_free_shuffles(
        _filter_valid_vectors(queries)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).distinct()


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return the embeddings as L2-normalised float64 rows. Rows are rescaled first so that squaring cannot overflow."""
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(_rowwise_dot(matrix, matrix))[:, None]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing sequentially so that scores do not depend on the task or on padding."""
    return np.cumsum(left * right, axis=1)[:, -1]


def _build_index(corpus: DataFrame, lsh: CrossPolytopeHash) -> DataFrame:
    """Return one row per vector and hash table, with its bucket ``key`` and ``cell``."""

    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for block in blocks(
                np.full(len(embeddings), lsh.dimensions), _VALUES_PER_BATCH // 16
            ):
                yield pa.array(list(lsh.keys(_to_unit_vectors(embeddings[block]))))

    hashed = materialize_and_free_shuffles(
        corpus.withColumn("keys", arrow_udf(compute_keys, "array<long>")("embedding"))
    )
    entries = hashed.select("vec_id", "embedding", explode("keys").alias("key"))
    return entries.withColumn("cell", shiftright("key", min(lsh.bits, _CELL_BITS)))


def _build_probes(
    queries: DataFrame, lsh: CrossPolytopeHash, n_probes: int
) -> DataFrame:
    """Return one row per query and ``cell``, with the bucket ``keys`` to probe in that cell."""

    def group_probes_by_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for block in blocks(
                np.full(len(embeddings), n_probes * lsh.dimensions), _VALUES_PER_BATCH
            ):
                unit_vectors = _to_unit_vectors(embeddings[block])
                keys = np.sort(
                    lsh.probes(unit_vectors, n_probes).reshape(len(unit_vectors), -1)
                )
                cells = keys >> min(lsh.bits, _CELL_BITS)
                is_cell_start = np.diff(cells, prepend=-1) != 0
                key_lists = pa.ListArray.from_arrays(
                    np.append(np.flatnonzero(is_cell_start), keys.size), keys.ravel()
                )
                cell_probes = pa.StructArray.from_arrays(
                    [cells[is_cell_start], key_lists], ["cell", "keys"]
                )
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(is_cell_start.sum(axis=1)), cell_probes
                )

    cell_probes = arrow_udf(
        group_probes_by_cell, "array<struct<cell: long, keys: array<long>>>"
    )("embedding")
    return materialize_and_free_shuffles(
        queries.withColumn("visits", cell_probes)
    ).select("vec_id", "embedding", inline("visits"))


def _tune_probe_count(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    lsh: CrossPolytopeHash,
    config: SearchConfig,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a bounded query sample."""
    sample = materialize_and_free_shuffles(
        queries.orderBy(xxhash64("vec_id", "embedding")).limit(config.tuning_queries)
    )
    ground_truth = materialize_and_free_shuffles(
        _brute_force_search(corpus, sample, k, config)
    )
    pairs = corpus.join(broadcast(ground_truth), "vec_id").join(
        broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        pairs.select("query", "embedding")
        .limit(config.tuning_queries * k)
        .toArrow()
        .combine_chunks()
    )
    if not pairs.num_rows:
        return 1
    query_vectors = _to_unit_vectors(pairs["query"].chunk(0))
    target_keys = lsh.keys(_to_unit_vectors(pairs["embedding"].chunk(0)))

    required_probes = np.full(len(target_keys), math.inf)
    n_probes = 1
    while np.isfinite(required_probes).mean() < config.target_recall:
        n_probes *= 4
        missing = np.flatnonzero(np.isinf(required_probes))
        for block in blocks(
            np.full(len(missing), n_probes * lsh.dimensions), _VALUES_PER_BATCH
        ):
            batch_idx = missing[block]
            hits = (
                lsh.probes(query_vectors[batch_idx], n_probes)
                == target_keys[batch_idx, :, None]
            ).any(axis=1)
            required_probes[batch_idx] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, math.inf
            )
    return int(
        np.quantile(required_probes, config.target_recall, method="inverted_cdf")
    )


def _brute_force_search(
    corpus: DataFrame, queries: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Search exhaustively by assigning all vectors to a single bucket that every query probes."""
    bucket_key = lit(0).cast("long")
    layout = {
        "cell": bucket_key,
        "n_row_block": lit(corpus.count() // config.tile_rows + 1),
        "n_query_block": lit(queries.count() // config.tile_queries + 1),
    }
    entries = corpus.withColumns(layout | {"key": bucket_key})
    probes = queries.withColumns(layout | {"keys": array(bucket_key)})
    return _find_top_k(entries, probes, k, config)


def _search_cells(
    entries: DataFrame, probes: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    def count_blocks(df: DataFrame, block_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(ceil(count("*") / block_size).alias(output_col))

    row_block_counts = count_blocks(entries, config.tile_rows, "n_row_block")
    layout = broadcast_if_small(
        materialize_and_free_shuffles(
            row_block_counts.join(
                count_blocks(probes, config.tile_queries, "n_query_block"), "cell"
            )
        )
    )
    return _find_top_k(
        entries.join(layout, "cell"), probes.join(layout, "cell"), k, config
    )


def _find_top_k(
    entries: DataFrame, probes: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Return each query's top ``k`` entries from the buckets it probes. Both inputs need per-cell block counts."""

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        """Salt each row into one block on its own side and replicate it for every block on the other side."""
        return (
            df.withColumn(salt_col, pmod(xxhash64("vec_id"), col(f"n_{salt_col}")))
            .withColumn(
                replica_col,
                explode(sequence(lit(0).cast("long"), col(f"n_{replica_col}") - 1)),
            )
            .drop(f"n_{salt_col}", f"n_{replica_col}")
            .groupBy("cell", "row_block", "query_block")
        )

    def rerank_tile(tile_probes: pa.Table, tile_entries: pa.Table) -> pa.Table:
        return _rerank(
            tile_probes.combine_chunks(),
            tile_entries.sort_by("key").combine_chunks(),
            k,
        )

    tiles = group_by_tile(probes, "query_block", "row_block").cogroup(
        group_by_tile(entries, "row_block", "query_block")
    )
    scored = tiles.applyInArrow(rerank_tile, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    column_names = ["query_id", "vec_id", "score"]
    if not (probes.num_rows and entries.num_rows):
        return pa.table(
            [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)], column_names
        )
    query_ids = probes["vec_id"].to_numpy()
    vector_ids = entries["vec_id"].to_numpy()
    keys = entries["key"].to_numpy()
    queries, vectors = _to_unit_vectors(probes["embedding"].chunk(0)), _to_unit_vectors(
        entries["embedding"].chunk(0)
    )
    queries, vectors = queries[:, : vectors.shape[1]], vectors[:, : queries.shape[1]]

    top_scores = np.full((len(queries), k), -math.inf)
    candidates = [np.zeros((3, 0))]
    for bucket_queries, key in _group_queries_by_key(probes["keys"].chunk(0)):
        bucket = slice(*np.searchsorted(keys, [key, key + 1]))
        for block in blocks(
            np.full(len(bucket_queries), bucket.stop - bucket.start), _VALUES_PER_BATCH
        ):
            batch_idx = bucket_queries[block]
            is_not_self = query_ids[batch_idx, None] != vector_ids[bucket]
            scores = np.where(
                is_not_self, queries[batch_idx] @ vectors[bucket].T, -math.inf
            )
            top_scores[batch_idx] = np.partition(
                np.hstack([top_scores[batch_idx], scores]), -k, axis=1
            )[:, -k:]
            query_idx, vector_idx = np.nonzero(
                is_not_self
                & (scores >= top_scores[batch_idx, :1] - _ROUNDING_TOLERANCE)
            )
            candidates.append(
                [
                    batch_idx[query_idx],
                    bucket.start + vector_idx,
                    scores[query_idx, vector_idx],
                ]
            )

    query_idx, vector_idx, scores = np.hstack(candidates)
    meets_cutoff = (
        scores >= top_scores[query_idx.astype(np.intp), 0] - _ROUNDING_TOLERANCE
    )
    query_idx, vector_idx = query_idx[meets_cutoff].astype(np.intp), vector_idx[
        meets_cutoff
    ].astype(np.intp)
    batches = blocks(np.full(len(query_idx), vectors.shape[1]), _VALUES_PER_BATCH)
    scores = np.concatenate(
        [
            [],
            *(
                _rowwise_dot(queries[query_idx[batch]], vectors[vector_idx[batch]])
                for batch in batches
            ),
        ]
    )
    return pa.table(
        [query_ids[query_idx], vector_ids[vector_idx], scores.clip(-1, 1)], column_names
    )


def _group_queries_by_key(probe_keys: pa.ListArray) -> Iterator[tuple[np.ndarray, int]]:
    keys = probe_keys.flatten().to_numpy()
    query_idx = offsets_to_row_indices(
        lengths_to_offsets(probe_keys.value_lengths().to_numpy())
    )
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    return zip(
        np.split(query_idx[order], run_offsets[1:-1]), keys[order[run_offsets[:-1]]]
    )

import math

import numpy as np
import pytest

from tests.support import assert_same_rows
from timepoint.llm import queries
from timepoint.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from timepoint.llm.neighbours import (
    SearchConfig,
    exact_neighbours,
    nearest_neighbours,
    recall,
)

SCHEMA = "vec_id long, embedding array<double>"
SMALL_TILES = SearchConfig(tile_rows=150, tile_queries=8)


def brute_force_knn(vectors, query_ids, k):
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    neighbours = []
    for query_id in query_ids:
        scored = sorted(
            (-math.fsum(unit_vectors[query_id] * vector), vec_id)
            for vec_id, vector in unit_vectors.items()
            if vec_id != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return neighbours


def test_fast_hadamard_transform_matches_dense_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    assert np.allclose(hadamard_transform(np.eye(16)), matrix / 4)


@pytest.mark.parametrize("bits", [1, 6, 9])
def test_probes_start_at_query_bucket_and_cover_all_buckets(bits):
    hash_family = CrossPolytopeHash(dimensions=20, bits=bits, tables=3)
    vectors = np.random.default_rng(0).normal(size=(7, 20))
    probes = hash_family.probes(vectors, 1000)
    assert np.array_equal(probes[:, :, 0], hash_family.keys(vectors))
    assert np.array_equal(probes[:, :, :5], hash_family.probes(vectors, 5))
    assert all(
        sorted(query_probes.ravel()) == list(range(3 << bits))
        for query_probes in probes
    )


def test_handles_skewed_vectors_with_small_tiles(spark, many_tasks):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1200, 24))
    points[::3], points[1::6] = points[0], points[1] + rng.normal(size=(200, 24)) / 100
    vectors = dict(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), SCHEMA)
    queries_df = vectors_df.filter("vec_id % 25 = 0")

    exact_df = exact_neighbours(vectors_df, queries_df, 5, SMALL_TILES)
    assert_same_rows(exact_df, brute_force_knn(vectors, range(0, 1200, 25), 5))
    approx_df = nearest_neighbours(vectors_df, queries_df, 5, SMALL_TILES)
    assert recall(approx_df, exact_df) >= 0.9
    assert [
        row.vec_id
        for row in approx_df.filter("query_id = 75").orderBy("rank").collect()
    ] == [0, 3, 6, 9, 12]


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [0.0, 0.0, 2.0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0, 0.0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr(
        "*", "1 AS score", "2 AS key", "3 AS cell", "4 AS query_id", "5 AS rank"
    )
    result_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 0 OR vec_id > 3"),
        5,
        SearchConfig(target_recall=0.1),
    )
    assert_same_rows(result_df, [(0, 1, 2, 0.6), (0, 2, 3, 0.0), (0, 3, 1, -1.0)])


def test_empty_input_or_single_vector_returns_no_neighbours(spark):
    single_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    for vectors_df, queries_df in [
        (single_df, single_df),
        (single_df.limit(0), single_df),
        (single_df, single_df.limit(0)),
    ]:
        result_df = nearest_neighbours(vectors_df, queries_df, 5)
        assert (
            result_df.columns == ["query_id", "rank", "vec_id", "score"]
            and result_df.isEmpty()
        )


def test_recall_generalizes_to_queries_not_used_for_tuning(spark, data_root):
    vectors_df = spark.read.parquet(str(data_root / "sf0.1" / "embeddings.parquet"))
    assert (
        recall(
            nearest_neighbours(vectors_df, vectors_df, 5),
            exact_neighbours(vectors_df, vectors_df, 5),
        )
        >= 0.9
    )


def test_query_scores_and_recall_against_brute_force(spark, sample):
    vectors = {
        row.vec_id: row.embedding
        for row in spark.read.parquet(f"{sample}/embeddings.parquet").collect()
    }
    ranked = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], len(vectors)
    )
    ground_truth = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in ranked
    }
    rows = queries.similar_vectors(spark, sample).collect()
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id][1], abs=1e-14)
        for row in rows
    )
    assert (
        sum(ground_truth[row.query_id, row.vec_id][0] <= 5 for row in rows)
        >= 0.9 * 5 * len(vectors) / 50
    )

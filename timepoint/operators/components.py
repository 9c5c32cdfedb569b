"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration assigns every node a leader: the node with the lowest random priority that it is known to be connected
to. The leaders form the next, smaller graph, so the number of iterations is logarithmic regardless of graph diameter.
Each task first runs union-find on its local edges, which usually reduces this to two or three iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from timepoint.sources.scratch import materialize
from timepoint.workers import register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame, links_at_once: int = 1_000_000) -> DataFrame:
    """Label each ``node`` in the undirected ``edges`` (a, b) with a representative node of its ``component``.

    Add a self-loop to include an isolated node. Each task buffers about ``links_at_once`` edges in memory, and
    iteration stops once the contracted graph is within that limit.
    """
    leader_history = []
    edges = materialize(edges.select("a", "b"))
    while (n_edges := edges.count()) > links_at_once:
        partitioned_edges = edges.repartitionByRange(
            math.ceil(n_edges / links_at_once), "a", "b"
        )
        star_edges = materialize(
            _find_local_components(
                partitioned_edges, len(leader_history), links_at_once
            )
        )
        leaders = materialize(
            star_edges.groupBy("node").agg(
                F.min(struct("priority", "leader"))["leader"].alias("component")
            )
        )
        leader_history.append(leaders)
        edges = materialize(_contract_edges(star_edges, leaders))

    final_star_edges = _find_local_components(
        edges.coalesce(1), len(leader_history), links_at_once
    )
    labels = materialize(
        final_star_edges.select("node", col("leader").alias("component"))
    )
    for leaders in reversed(leader_history):
        component_mapping = labels.toDF("component", "merged_into")
        labels = leaders.join(component_mapping, "component", "left").select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _contract_edges(star_edges: DataFrame, leaders: DataFrame) -> DataFrame:
    partially_relabelled = (
        star_edges.join(leaders.toDF("node", "a"), "node")
        .select("leader", "a")
        .distinct()
    )
    return (
        partially_relabelled.join(leaders.toDF("leader", "b"), "leader")
        .filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_local_components(
    edges: DataFrame, iteration: int, links_at_once: int
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_batches, n_buffered_rows = [], 0
        for batch in batches:
            buffered_batches.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= links_at_once:
                yield _build_star_edges(pa.Table.from_batches(buffered_batches))
                buffered_batches, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield _build_star_edges(pa.Table.from_batches(buffered_batches))

    priorities = [
        xxhash64(lit(iteration), endpoint).alias(f"priority_{endpoint}")
        for endpoint in "ab"
    ]
    dtype = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b", *priorities).mapInArrow(
        process_partition, f"node {dtype}, leader {dtype}, priority long"
    )


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable through ``edges``, using vectorized union-find."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), np.int64)
    priority[codes] = np.concatenate(
        [edges["priority_a"].to_numpy(), edges["priority_b"].to_numpy()]
    )
    priority_order = np.argsort(priority)

    a, b = np.split(np.argsort(priority_order)[codes], 2)
    root = np.arange(len(nodes))
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
        a, b = root[a], root[b]

    leader = priority_order[root]
    return pa.record_batch(
        {
            "node": nodes.take(priority_order),
            "leader": nodes.take(leader),
            "priority": priority[leader],
        }
    )

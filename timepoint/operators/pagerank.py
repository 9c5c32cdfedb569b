"""Weighted PageRank using iterative joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from timepoint.functions.numbers import ratio_or_zero
from timepoint.operators.totals import with_totals
from timepoint.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 8

# Bidirectional routes make plain power iteration oscillate. Retaining 10% of the previous rank damps the oscillation.
_RELAXATION = 0.9


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Compute the ``rank`` of each ``node`` to a relative error of about ``tolerance``. Ranks sum to 1.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. Every node must have a self-loop, which
    may have weight 0. This lets each iteration read the previous ranks only once, keeping the query plan linear.

    Dangling nodes (no outgoing weight) distribute their rank uniformly. This only scales the solution, so the final
    normalization accounts for it.
    """
    weighted = with_totals(
        materialize(edges), {"outgoing": (F.sum, "weight")}, ["source"]
    )
    transitions = materialize(
        weighted.select(
            "source", "target", ratio_or_zero("weight", "outgoing").alias("share")
        )
    )
    nodes = transitions.filter(col("source") == col("target")).select(
        col("source").alias("node")
    )
    ranks = nodes.withColumn("rank", lit(1.0))
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            ranks = _update_ranks(ranks, transitions, damping)
        ranks = materialize(ranks)
        if ranks.filter(
            F.abs("residual") > col("rank") * tolerance * (1 - damping)
        ).isEmpty():
            break
    return with_totals(ranks, {"total": (F.sum, "rank")}).select(
        "node", (col("rank") / col("total")).alias("rank")
    )


def _update_ranks(
    ranks: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    rank = col("rank")
    previous_rank = F.max(when(col("source") == col("target"), rank))
    residual = F.sum(rank * col("share")) * damping + (1 - damping) - previous_rank
    return (
        transitions.join(ranks.withColumnRenamed("node", "source"), "source")
        .groupBy(col("target").alias("node"))
        .agg(
            (previous_rank + residual * _RELAXATION).alias("rank"),
            residual.alias("residual"),
        )
    )

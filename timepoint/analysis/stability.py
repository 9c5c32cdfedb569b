"""Stability of the priority ranking under different weights and bootstrap resampling of service dates."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lit,
    sequence,
    struct,
    when,
)

from timepoint.analysis.punctuality import aggregate_events
from timepoint.analysis.scoring import (
    PRIORITY_COMPONENTS,
    PriorityWeights,
    get_top_routes,
    weighted_sum,
)
from timepoint.operators.ranking import SCORE_DECIMALS
from timepoint.operators.reshape import drop_nulls, repartition_for_fanout
from timepoint.sources.scratch import materialize
from timepoint.sources.store import collect_partition_values
from timepoint.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_DAILY_AGGREGATE_COLUMNS = ("n_events", "n_delays", "delay_sum", "n_severe")
_ROUTE_BATCH_SIZE = 2048


def compute_weight_sensitivity(
    priority: DataFrame, n: int = 10, steps: int = 10
) -> DataFrame:
    """Count the weight combinations that rank each route in the top ``n``, and report its best and default rank.

    The weight grid contains all triples of multiples of ``1 / steps`` that sum to 1.
    """
    triples = [
        (a, b, steps - a - b) for a in range(steps + 1) for b in range(steps + 1 - a)
    ]
    weight_grid = [
        PriorityWeights(*(numerator / steps for numerator in triple))
        for triple in triples
    ]
    is_on_grid = col("weighting") < len(weight_grid)
    is_default = col("weighting") == len(weight_grid)
    weights = [
        get(lit(np.array(values)), "weighting")
        for values in zip(*weight_grid, PriorityWeights())
    ]
    routes = repartition_for_fanout(
        priority.select("route_id", *PRIORITY_COMPONENTS), "route_id"
    )
    scores = routes.withColumn(
        "weighting", explode(sequence(lit(0), lit(len(weight_grid))))
    ).select(
        "weighting",
        "route_id",
        weighted_sum(weights, PRIORITY_COMPONENTS).alias("priority_score"),
    )
    return (
        get_top_routes(scores, n, ["weighting"])
        .groupBy("route_id")
        .agg(
            count_if(is_on_grid).cast("int").alias(f"n_top{n}"),
            F.min("rank_no").alias("best_rank"),
            F.min(when(is_default, col("rank_no"))).alias("default_rank"),
        )
    )


def bootstrap_rank_stability(
    schedule: DataFrame,
    delays: DataFrame,
    n: int = 10,
    n_resamples: int = 1000,
    seed: int = 42,
    weights: PriorityWeights = PriorityWeights(),
) -> DataFrame:
    """Estimate each scheduled route's probability of ranking in the top ``n`` by bootstrapping service dates.

    Events are aggregated once per route and day. A resample only reweights the days, so a task computes all resamples
    for a block of routes with one matrix product. The first pass finds each resample's maxima; the second scores the
    routes and emits each block's top ``n``. The standard error is at most ``0.5 / sqrt(n_resamples)``.
    """
    daily_totals = materialize(
        aggregate_events(
            drop_nulls(delays, "service_date"), "route_id", "service_date"
        ).fillna(0, ["delay_sum"])
    )
    dates = np.array(
        sorted(collect_partition_values(daily_totals, "service_date")),
        dtype="datetime64[D]",
    )
    draw_counts = _resample_days(len(dates), n_resamples, seed)
    histories = daily_totals.groupBy("route_id").agg(
        collect_list(struct("service_date", *_DAILY_AGGREGATE_COLUMNS)).alias("days")
    )
    routes = materialize(
        schedule.select("route_id", "n_trips").join(histories, "route_id", "left")
    )

    def compute_block_maxima(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, components in _iter_resampled_components(batches, dates, draw_counts):
            yield pa.record_batch(
                [np.arange(n_resamples), *components.max(axis=2)],
                ["resample", "impact", "trips", "share"],
            )

    maxima = (
        routes.mapInArrow(
            compute_block_maxima,
            "resample long, impact double, trips double, share double",
        )
        .groupBy("resample")
        .max("impact", "trips", "share")
    )
    scale = np.ones((len(weights), n_resamples, 1))
    for resample_idx, *max_values in maxima.collect():
        scale[:, resample_idx, 0] = [
            weight / (max_value or 1.0)
            for weight, max_value in zip(weights, max_values)
        ]

    def select_block_top_routes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for route_ids, components in _iter_resampled_components(
            batches, dates, draw_counts
        ):
            scores = (components * scale).sum(axis=0)
            top_indices = np.argsort(
                -scores.round(SCORE_DECIMALS), axis=1, kind="stable"
            )[:, :n]
            resample_idx = np.repeat(np.arange(n_resamples), top_indices.shape[1])
            route_idx = top_indices.ravel()
            columns = {
                "resample": resample_idx,
                "route_id": route_ids.take(route_idx),
                "priority_score": scores[resample_idx, route_idx],
            }
            yield pa.record_batch(columns)

    candidates = routes.mapInArrow(
        select_block_top_routes, "resample long, route_id string, priority_score double"
    )
    top_n_counts = (
        get_top_routes(candidates, n, ["resample"]).groupBy("route_id").count()
    )
    probability = coalesce("count", lit(0)) / n_resamples
    return routes.join(top_n_counts, "route_id", "left").select(
        "route_id", probability.alias(f"top{n}_probability")
    )


def _resample_days(n_days: int, n_resamples: int, seed: int) -> np.ndarray:
    """Sample days with replacement and return the draw counts, with shape ``(n_resamples, n_days)``."""
    if not n_days:
        return np.zeros((n_resamples, 0))
    return (
        np.random.default_rng(seed)
        .multinomial(n_days, np.full(n_days, 1 / n_days), n_resamples)
        .astype(float)
    )


def _iter_resampled_components(
    batches: Iterable[pa.RecordBatch], dates: np.ndarray, draw_counts: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each block's sorted route ids with their impact, trip count and severe share per resample and route."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROUTE_BATCH_SIZE):
            block = batch.slice(start, _ROUTE_BATCH_SIZE).sort_by("route_id")
            days = block["days"].flatten()
            day_idx = np.searchsorted(
                dates, days.field("service_date").to_numpy(zero_copy_only=False)
            )
            route_idx = pc.list_parent_indices(block["days"]).to_numpy()
            daily_totals = np.zeros(
                (len(_DAILY_AGGREGATE_COLUMNS), len(dates), block.num_rows)
            )
            daily_totals[:, day_idx, route_idx] = [
                days.field(name).to_numpy() for name in _DAILY_AGGREGATE_COLUMNS
            ]
            n_events, n_delays, delay_sum, n_severe = draw_counts @ daily_totals
            impact = np.maximum(delay_sum / np.maximum(n_delays, 1), 0) * n_events
            trip_counts = np.broadcast_to(block["n_trips"].to_numpy(), impact.shape)
            yield block["route_id"], np.stack(
                [impact, trip_counts, n_severe / np.maximum(n_events, 1)]
            )

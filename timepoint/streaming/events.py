"""Streaming jobs that process delay events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, unix_seconds

from timepoint.analysis import disruptions, punctuality, schedule, scoring
from timepoint.analysis.scoring import PriorityWeights
from timepoint.functions.measures import metric_exprs
from timepoint.functions.service_time import utc_date
from timepoint.operators.reshape import drop_nulls
from timepoint.sources import schemas
from timepoint.sources.network import Network, table_path
from timepoint.sources.scratch import materialize
from timepoint.sources.store import (
    TableStore,
    StoreTransaction,
    collect_partition_values,
)
from timepoint.sources.streams import read_parquet_stream
from timepoint.streaming.runner import TriggerConfig, run_stream


def track_route_priority(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    weights: PriorityWeights = PriorityWeights(),
) -> DataFrame:
    """Maintain ``route_priority``. Streaming state is bounded to one row of aggregates per route."""
    network = Network(spark, data_dir)
    routes = network.routes
    route_schedule = materialize(schedule.route_schedule(routes, network.trips))

    def rescore_routes(
        route_aggregates: DataFrame, store: TableStore, update: StoreTransaction
    ) -> None:
        route_delays = punctuality.finalize_route_metrics(
            materialize(route_aggregates), routes
        )
        update.replace(
            "route_priority",
            scoring.score_routes(route_schedule, route_delays, weights),
        )

    aggregates = punctuality.aggregate_events(
        drop_nulls(_read_event_stream(spark, data_dir, pace), "route_id"), "route_id"
    )
    return run_stream(
        "route_priority", aggregates, store_dir, rescore_routes, pace, "complete"
    ).read("route_priority")


def track_delay_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``delay_windows``, the aggregates per route and 15-minute event-time window, including late events."""
    store = run_stream(
        "delay_windows",
        _read_event_stream(spark, data_dir, pace),
        store_dir,
        _update_delay_windows,
        pace,
    )
    windows = _merge_windows(store.read("delay_windows"))
    return windows.select(
        "route_id", "window_start", *metric_exprs(on_time_share=False)
    )


def track_disruptions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``episodes`` by sessionizing severe delays per route. Late events can extend or merge episodes."""
    return run_stream(
        "disruptions",
        _read_event_stream(spark, data_dir, pace),
        store_dir,
        _update_episodes,
        pace,
    ).read("episodes")


def _read_event_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "delays"), schemas.EVENTS, pace.files_per_batch
    )


def _merge_windows(tallies: DataFrame) -> DataFrame:
    return punctuality.roll_up_aggregates(tallies, "route_id", "window_start")


def _update_delay_windows(
    events: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    window_date = utc_date(unix_seconds("window_start"))
    update.accumulate(
        "delay_windows",
        disruptions.aggregate_by_window(events),
        window_date,
        _merge_windows,
    )


def _update_episodes(
    events: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    """Merge new events into the episodes. Each episode is stored in one partition, by route bucket and end date.

    An event can only merge into an episode that ends between one session gap before it and one gap plus the longest
    episode duration so far after it. Only partitions in that range are rewritten.
    """
    gap_sec = disruptions.EPISODE_GAP_SEC
    max_duration_sec = store.mark("longest_episode_sec", 0)
    new_intervals = materialize(disruptions.get_severe_delay_intervals(events))
    affected_dates = sequence(
        utc_date(col("first_sec") - gap_sec),
        utc_date(col("last_sec") + gap_sec + max_duration_sec),
    )
    partitions = collect_partition_values(
        new_intervals.withColumn("day", explode(affected_dates)),
        store.bucket("route_id", "day"),
    )

    sessionized = disruptions.assign_episodes(
        store.read_with("sightings", partitions, new_intervals)
    )
    intervals = update.replace_parts(
        "sightings",
        sessionized,
        store.bucket("route_id", utc_date("ended_sec")),
        partitions,
    )
    partition_expr = store.bucket("route_id", utc_date(unix_seconds("ended_at")))
    update.replace_parts(
        "episodes",
        disruptions.summarize_episodes(intervals),
        partition_expr,
        partitions,
    )
    [batch_max_duration_sec] = intervals.agg(
        F.max(col("ended_sec") - col("started_sec"))
    ).first()
    update.marks["longest_episode_sec"] = max(
        max_duration_sec, batch_max_duration_sec or 0
    )

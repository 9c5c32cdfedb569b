"""End-to-end pipeline for all feeds, from raw input files to rankings and the improvement scenario."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from timepoint.analysis import punctuality, scenario, schedule, scoring
from timepoint.analysis.scenario import Improvement
from timepoint.analysis.scoring import HotspotWeights, PriorityWeights
from timepoint.jobs.loading import (
    FEED_KEY,
    get_current_feeds,
    create_empty_events,
    write_events,
    write_timetables,
)
from timepoint.operators.reshape import unpivot_metrics
from timepoint.sources.deliveries import fingerprint, read_archives, read_delay_files
from timepoint.sources.store import TableStore, StoreTransaction
from timepoint.workers import run_concurrently

Stage = Callable[[TableStore, StoreTransaction], object]

_REPORTED_METRICS = [scenario.BASELINE, scenario.SCENARIO, "reduction_pct"]

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    archives: str,
    warehouse: str,
    delay_csvs: str | None = None,
    priority_weights: PriorityWeights = PriorityWeights(),
    hotspot_weights: HotspotWeights = HotspotWeights(),
    improvement: Improvement = Improvement(),
) -> DataFrame:
    """Load all feeds, compute metrics and rankings, run the scenario and return one summary row per feed.

    Each stage commits its tables together with a signature of its inputs and is skipped if that signature is
    unchanged. A rerun therefore resumes an interrupted refresh, and a changed input or parameter recomputes only the
    affected stage and those downstream. An update to the warehouse by another job invalidates the signatures. As in a
    regular load, the report covers only this delivery: without delay files it shows no events, though stored ones remain.
    """
    feed_archives = read_archives(spark, archives)
    files = read_delay_files(spark, delay_csvs)
    stages: list[tuple[str, Stage]] = [
        (
            f"timetables from {fingerprint(spark, archives)}",
            partial(write_timetables, feed_archives),
        ),
        (f"events from {fingerprint(spark, delay_csvs)}", partial(_load_events, files)),
        ("measures", partial(_compute_metrics, files)),
        (
            f"rankings by {priority_weights} and {hotspot_weights}",
            partial(_rank_routes_and_stops, priority_weights, hotspot_weights),
        ),
        (f"scenario for {improvement}", partial(_run_scenario, improvement)),
    ]
    store = TableStore(spark, warehouse)
    for stage_number, (_, stage) in enumerate(stages, start=1):
        signatures = [signature for signature, _ in stages[:stage_number]]
        if (
            store.mark("refreshed_at") == store.version
            and store.mark("refreshed")[:stage_number] == signatures
        ):
            log.info("already done: %s", signatures[-1])
            continue
        log.info("running: %s", signatures[-1])
        with store.update(
            refreshed=signatures, refreshed_at=store.version + 1
        ) as update:
            stage(store, update)
    return _build_report(store)


def _load_events(files: DataFrame, store: TableStore, update: StoreTransaction) -> None:
    if not files.isEmpty():
        write_events(files, update)


def _compute_metrics(
    files: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    routes = store.read("routes")
    events = (
        create_empty_events(store.spark) if files.isEmpty() else store.read("delays")
    )
    tables = {
        "route_schedule_kpis": schedule.route_schedule(
            routes, store.read("trips"), FEED_KEY
        ),
        "stop_activity_kpis": schedule.stop_activity(
            store.read("stops"), store.read("stop_times"), FEED_KEY
        ),
    }
    delay_tables = {
        "route_delay_kpis": punctuality.compute_reported_route_metrics(
            events, routes, FEED_KEY
        ),
        "stop_delay_kpis": punctuality.compute_stop_metrics(events, FEED_KEY),
        "hour_delay_kpis": punctuality.compute_hourly_metrics(events, FEED_KEY),
    }
    tables |= {
        name: df.join(store.read("feeds"), "feed_name", "semi")
        for name, df in delay_tables.items()
    }
    run_concurrently(
        store.spark,
        {name: partial(update.replace, name, df) for name, df in tables.items()},
    )


def _rank_routes_and_stops(
    priority_weights: PriorityWeights,
    hotspot_weights: HotspotWeights,
    store: TableStore,
    update: StoreTransaction,
) -> None:
    def rank_routes() -> DataFrame:
        inputs = store.read("route_schedule_kpis"), store.read("route_delay_kpis")
        return update.replace(
            "prioritized_routes",
            scoring.score_routes(*inputs, priority_weights, FEED_KEY),
        )

    def rank_stops() -> DataFrame:
        inputs = store.read("stop_activity_kpis"), store.read("stop_delay_kpis")
        return update.replace(
            "stop_hotspot_kpis", scoring.score_stops(*inputs, hotspot_weights, FEED_KEY)
        )

    run_concurrently(store.spark, {"routes": rank_routes, "stops": rank_stops})


def _run_scenario(
    improvement: Improvement, store: TableStore, update: StoreTransaction
) -> None:
    routes = scenario.improve_routes(
        store.read("route_delay_kpis"),
        store.read("prioritized_routes"),
        improvement,
        FEED_KEY,
    )
    totals = scenario.totals(update.replace("scenario_routes_delay", routes), FEED_KEY)
    all_feed_totals = (
        store.read("feeds")
        .select(*FEED_KEY)
        .join(totals, "feed_name", "left")
        .fillna(0.0)
    )
    update.replace("scenario_summary", unpivot_metrics(all_feed_totals, FEED_KEY))


def _build_report(store: TableStore) -> DataFrame:
    event_counts = (
        store.read("stop_delay_kpis")
        .groupBy(*FEED_KEY)
        .agg(F.sum("n_delay_events").alias("n_events"))
    )
    top_route = scoring.get_top_routes(
        store.read("prioritized_routes"), 1, FEED_KEY
    ).select(
        *FEED_KEY,
        col("route_id").alias("top_route_id"),
        col("priority_score").alias("top_priority_score"),
    )
    top_stop = scoring.get_top_stops(
        store.read("stop_hotspot_kpis"), 1, FEED_KEY
    ).select(
        *FEED_KEY,
        col("stop_id").alias("top_stop_id"),
        col("hotspot_score").alias("top_hotspot_score"),
    )
    scenario_metrics = (
        store.read("scenario_summary")
        .groupBy(*FEED_KEY)
        .pivot("metric", _REPORTED_METRICS)
        .max("value")
    )
    report = get_current_feeds(store)
    for df in (event_counts, top_route, top_stop, scenario_metrics):
        report = report.join(df, "feed_name", "left")
    return report.fillna(0, ["n_events"])

"""Incremental maintenance of stored tables as corrections and new service dates arrive.

Tables are partitioned by service date, and a batch overwrites only the partitions it affects. The latest message for
each event is also stored, so updates are idempotent: a batch can arrive late, be replayed or be retried after a crash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from timepoint.analysis import sketches
from timepoint.analysis.corrections import (
    apply_corrections,
    is_valid_message,
    get_latest_messages,
)
from timepoint.analysis.punctuality import compute_daily_route_metrics
from timepoint.sources.network import Network
from timepoint.sources.store import (
    TableStore,
    StoreTransaction,
    collect_partition_values,
)
from timepoint.workers import run_concurrently


def merge_corrections(spark: SparkSession, data_dir: str, store_dir: str) -> DataFrame:
    """Apply a network's correction messages to a stored copy of its events and return the corrected table.

    The events are copied on the first run. After that, only correction messages modify the stored table.
    """
    network = Network(spark, data_dir)
    store = TableStore(spark, store_dir)
    if not store.has("events"):
        with store.update() as update:
            update.replace("events", network.delays, "service_date", gather=False)
    apply_messages(store, network.delay_updates)
    return store.read("events")


def apply_messages(store: TableStore, messages: DataFrame) -> None:
    """Merge a batch of messages into the stored ``events`` and append invalid ones to ``ignored_messages``."""
    service_dates = collect_partition_values(
        messages.filter(is_valid_message()), "service_date"
    )
    invalid_messages = messages.filter(~is_valid_message()).distinct()
    if store.has("ignored_messages"):
        invalid_messages = invalid_messages.join(
            store.read("ignored_messages"), "update_id", "anti"
        )

    with store.update() as update:

        def correct_events() -> DataFrame:
            events = apply_corrections(
                store.read("events", service_dates),
                _upsert_latest_messages(store, update, messages, service_dates),
            )
            return update.replace_parts(
                "events", events, "service_date", service_dates, gather=False
            )

        run_concurrently(
            store.spark,
            {
                "events": correct_events,
                "ignored": partial(update.append, "ignored_messages", invalid_messages),
            },
        )


def refresh_daily_kpis(
    spark: SparkSession, data_dir: str, store_dir: str, n_batches: int = 2
) -> DataFrame:
    """Incrementally update daily route KPIs from a network's corrections, batched by issue time."""
    network = Network(spark, data_dir)
    store = TableStore(spark, store_dir)
    return update_daily_kpis(
        store, network.delays, _batch_by_issue_time(network.delay_updates, n_batches)
    )


def update_daily_kpis(
    store: TableStore, events: DataFrame, batches: Iterable[DataFrame]
) -> DataFrame:
    """Build ``daily_route_kpis`` if it is missing, then recompute the partitions affected by each message batch.

    ``events`` holds the raw, uncorrected events. Corrections are applied on read without copying the table, and events
    with no matching message are aggregated in the tasks that read them.
    """
    if not store.has("daily_route_kpis"):
        with store.update() as update:
            update.replace(
                "daily_route_kpis", compute_daily_route_metrics(events), "service_date"
            )
    for messages in batches:
        service_dates = collect_partition_values(
            messages.filter(is_valid_message()), "service_date"
        )
        if not service_dates:
            continue
        with store.update() as update:
            latest_messages = _upsert_latest_messages(
                store, update, messages, service_dates
            )
            corrected = apply_corrections(
                events.filter(col("service_date").isin(service_dates)), latest_messages
            )
            update.replace_parts(
                "daily_route_kpis",
                compute_daily_route_metrics(corrected),
                "service_date",
                service_dates,
            )
    return store.read("daily_route_kpis")


def _upsert_latest_messages(
    store: TableStore,
    update: StoreTransaction,
    messages: DataFrame,
    service_dates: list[date],
) -> DataFrame:
    """Upsert ``messages`` into ``winning_messages`` and return the latest message per event for ``service_dates``."""
    latest_messages = get_latest_messages(
        store.read_with("winning_messages", service_dates, messages)
    )
    return update.replace_parts(
        "winning_messages", latest_messages, "service_date", service_dates
    )


def summarize_days(
    spark: SparkSession, data_dir: str, store_dir: str, since: date | None = None
) -> DataFrame:
    """Store mergeable sketches per route and day, and return weekly and overall counts estimated from them.

    If ``since`` is given, earlier events are not read and their stored sketches are left unchanged.
    """
    events = Network(spark, data_dir).delays
    store = TableStore(spark, store_dir)
    stale_dates = [
        day for day in store.days("daily_summaries") if since is None or day >= since
    ]
    if since is not None:
        events = events.filter(col("service_date") >= since)
    with store.update() as update:
        update.replace_parts(
            "daily_summaries",
            sketches.build_daily_sketches(events),
            "service_date",
            stale_dates,
        )
    return sketches.estimate_weekly_counts(store.read("daily_summaries"))


def _batch_by_issue_time(messages: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    if n_batches < 1:
        raise ValueError(
            f"there must be at least one batch, but {n_batches} were asked for"
        )
    issued_micros = unix_micros("issued_at")
    min_micros, max_micros = messages.agg(
        F.min(issued_micros), F.max(issued_micros)
    ).first()
    if min_micros is None:
        return
    interval_micros = (max_micros - min_micros) // n_batches + 1
    for start in range(min_micros, max_micros + 1, interval_micros):
        bounds = (
            timestamp_micros(lit(micros))
            for micros in (start, start + interval_micros - 1)
        )
        yield messages.filter(col("issued_at").between(*bounds))

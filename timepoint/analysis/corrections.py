"""Correction messages that upsert or delete events.

A message identifies its event by ``EVENT_KEY``. Conflicts are resolved by last-write-wins on issue time, regardless
of delivery order. The only state needed between batches is therefore the latest message per key, including deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from timepoint.analysis.propagation import RUN_KEY
from timepoint.functions.service_time import (
    HOUR,
    MINUTE,
    epoch_seconds,
    period_start,
    service_seconds,
    with_valid_seconds,
)
from timepoint.operators.ranking import top_n_rows
from timepoint.operators.reshape import union_tables
from timepoint.operators.sieve import split_by_bloom_filter
from timepoint.sources.schemas import EVENT_COLUMNS, EVENTS

EVENT_KEY = (*RUN_KEY, "stop_id", "planned_arrival")

_UPSERT, _DELETE = "upsert", "delete"
_MICROS_PER_SECOND = 1_000_000


def is_valid_message() -> Column:
    """Return whether a message has a known change type and a complete event key. The result is never null."""
    is_valid = coalesce(col("change_type").isin(_UPSERT, _DELETE), lit(False))
    for name in EVENT_KEY:
        is_valid &= col(name).isNotNull()
    return is_valid


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest valid message for each event, breaking ties by highest ``update_id``."""
    latest_first = [desc("issued_at"), desc("update_id")]
    return top_n_rows(
        messages.filter(is_valid_message()), 1, latest_first, EVENT_KEY
    ).drop("rank_no")


def apply_corrections(events: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Remove the events whose key appears in ``latest_messages``, then add one row for each upsert.

    Both tables are scanned more than once, so that only events that may match a message are shuffled.
    """
    key_hash = xxhash64(*(col(name).cast(EVENTS[name].dataType) for name in EVENT_KEY))
    candidates, unmatched = split_by_bloom_filter(
        events, key_hash, latest_messages.select(key_hash)
    )
    parts = (
        unmatched,
        candidates.join(latest_messages, list(EVENT_KEY), "anti"),
        _filter_upserts(latest_messages),
    )
    return union_tables(part.select(*EVENT_COLUMNS) for part in parts)


def compute_run_status(latest_messages: DataFrame) -> DataFrame:
    """Return each run's number of active reports and the report with the latest planned arrival."""
    furthest_report = F.max(
        struct("planned_sec", "update_id", "stop_id", "planned_arrival", "delay_min")
    )
    return (
        with_valid_seconds(
            _filter_upserts(latest_messages), "planned_arrival", "planned_sec"
        )
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("n_live"), furthest_report.alias("furthest"))
        .select("service_date", "trip_id", "n_live", "furthest.*")
        .drop("planned_sec")
    )


def compute_hourly_lag(messages: DataFrame, late_after_min: int = 120) -> DataFrame:
    """Summarize the lag between actual arrival and message issue time, per UTC hour of issue."""
    arrival_epoch_sec = epoch_seconds("service_date", service_seconds("actual_arrival"))
    return (
        messages.select(
            timestamp_seconds(period_start(unix_seconds("issued_at"), HOUR)).alias(
                "issued_hour"
            ),
            (
                (unix_micros("issued_at") - arrival_epoch_sec * _MICROS_PER_SECOND)
                / (MINUTE * _MICROS_PER_SECOND)
            ).alias("lag_min"),
        )
        .groupBy("issued_hour")
        .agg(
            count("*").alias("n_messages"),
            count("lag_min").alias("n_timed"),
            count_if(col("lag_min") > late_after_min).alias("n_late"),
            F.max("lag_min").alias("max_lag_min"),
        )
    )


def merge_lag(partial_lags: DataFrame) -> DataFrame:
    """Merge the :func:`compute_hourly_lag` results of disjoint message batches."""
    counts = (F.sum(name).alias(name) for name in ("n_messages", "n_timed", "n_late"))
    return partial_lags.groupBy("issued_hour").agg(
        *counts, F.max("max_lag_min").alias("max_lag_min")
    )


def _filter_upserts(latest_messages: DataFrame) -> DataFrame:
    return latest_messages.filter(col("change_type") == _UPSERT)

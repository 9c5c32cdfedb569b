"""Streaming jobs that process correction messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from timepoint.analysis import corrections
from timepoint.functions.service_time import utc_date
from timepoint.sources import schemas
from timepoint.sources.network import table_path
from timepoint.sources.store import (
    TableStore,
    StoreTransaction,
    collect_partition_values,
)
from timepoint.sources.streams import read_parquet_stream
from timepoint.streaming.runner import TriggerConfig, run_stream


def track_trip_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``trip_status``, the report furthest along each trip run. Retracting it restores the previous one."""
    valid_messages = _read_message_stream(spark, data_dir, pace).filter(
        corrections.is_valid_message()
    )
    return run_stream(
        "trip_status", valid_messages, store_dir, _upsert_trip_status, pace
    ).read("trip_status")


def track_update_lag(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append deduplicated messages to ``messages``, and aggregate their reporting lag per hour in ``update_lag``."""
    store = run_stream(
        "update_lag",
        _read_message_stream(spark, data_dir, pace),
        store_dir,
        _update_message_log,
        pace,
    )
    return corrections.merge_lag(store.read("update_lag"))


def _read_message_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return read_parquet_stream(
        spark,
        table_path(data_dir, "delay_updates"),
        schemas.MESSAGES,
        pace.files_per_batch,
    )


def _upsert_trip_status(
    messages: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    partition_expr = store.bucket("trip_id", "service_date")
    partitions = collect_partition_values(messages, partition_expr)
    latest_messages = corrections.get_latest_messages(
        store.read_with("status_messages", partitions, messages)
    )
    stored_messages = update.replace_parts(
        "status_messages", latest_messages, partition_expr, partitions
    )
    update.replace_parts(
        "trip_status",
        corrections.compute_run_status(stored_messages),
        partition_expr,
        partitions,
    )


def _update_message_log(
    messages: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    """Append new messages and their lag. Redeliveries are exact duplicates, so they share the original's partition."""
    partition_expr = store.bucket("update_id", utc_date(unix_seconds("issued_at")))
    new_messages = messages.distinct()
    if store.has("messages"):
        new_messages = new_messages.join(
            store.read("messages", collect_partition_values(messages, partition_expr)),
            "update_id",
            "anti",
        )
    hourly_lag = corrections.compute_hourly_lag(
        update.append("messages", new_messages, partition_expr)
    )
    update.accumulate(
        "update_lag",
        hourly_lag,
        utc_date(unix_seconds("issued_hour")),
        corrections.merge_lag,
    )

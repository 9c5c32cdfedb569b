"""Streaming ingestion of delivered delay files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from timepoint.analysis.punctuality import roll_up_aggregates, aggregate_events
from timepoint.functions.measures import metric_exprs
from timepoint.operators.ranking import top_n_rows
from timepoint.sources import delay_files
from timepoint.sources.deliveries import stream_delay_files
from timepoint.sources.scratch import materialize
from timepoint.sources.store import (
    TableStore,
    StoreTransaction,
    collect_partition_values,
)
from timepoint.streaming.runner import TriggerConfig, run_stream
from timepoint.workers import run_concurrently

_DELIVERY_KEYS = ["feed_name", "content_hash"]
_FEED_DAY_KEYS = ["feed_name", "service_date"]


def ingest_delay_files(
    spark: SparkSession,
    delay_csvs: str,
    store_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest each new file into ``delays`` and ``delay_rejects``, and maintain ``daily_totals`` per feed.

    Files are deduplicated by feed and content hash against the full delivery history.
    """
    files = stream_delay_files(spark, delay_csvs, pace.files_per_batch)
    store = run_stream("delay_files", files, store_dir, _ingest_batch, pace)
    return _merge_totals(store.read("daily_totals")).select(
        *_FEED_DAY_KEYS, *metric_exprs(on_time_share=False)
    )


def _merge_totals(tallies: DataFrame) -> DataFrame:
    return roll_up_aggregates(tallies, *_FEED_DAY_KEYS)


def _ingest_batch(
    files: DataFrame, store: TableStore, update: StoreTransaction
) -> None:
    file_hashes = files.select(
        "file_id",
        "received_at",
        "feed_name",
        sha2("csv_text", 256).alias("content_hash"),
    )
    new_deliveries = materialize(
        top_n_rows(file_hashes, 1, ["received_at", "file_id"], _DELIVERY_KEYS).drop(
            "rank_no"
        )
    )
    partition_expr = store.bucket("content_hash")
    if store.has("deliveries"):
        existing_deliveries = store.read(
            "deliveries", collect_partition_values(new_deliveries, partition_expr)
        )
        new_deliveries = new_deliveries.join(
            existing_deliveries, _DELIVERY_KEYS, "anti"
        ).select(*file_hashes.columns)
    new_files = files.join(
        update.append("deliveries", new_deliveries, partition_expr), "file_id", "semi"
    )
    records = materialize(delay_files.validate_records(new_files))
    events = delay_files.select_valid_events(records)
    writes = {
        "events": partial(update.append, "delays", events, "service_date"),
        "rejects": partial(
            update.append, "delay_rejects", delay_files.rejected(records)
        ),
        "totals": partial(
            update.accumulate,
            "daily_totals",
            aggregate_events(events, *_FEED_DAY_KEYS),
            "service_date",
            _merge_totals,
        ),
    }
    run_concurrently(store.spark, writes)

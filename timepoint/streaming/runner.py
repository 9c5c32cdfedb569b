"""Exactly-once writes of streaming micro-batches to a table store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from timepoint.sources.frames import create_empty_df
from timepoint.sources.scratch import scratch_scope
from timepoint.sources.store import TableStore, StoreTransaction

ApplyBatch = Callable[[DataFrame, TableStore, StoreTransaction], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an interval such as ``"1 minute"``, the stream processes available data and stops."""

    every: str | None = None
    files_per_batch: int | None = None


def run_stream(
    job_name: str,
    stream: DataFrame,
    store_dir: str,
    apply_batch: ApplyBatch,
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> TableStore:
    """Write a stream to the store at ``store_dir``, resuming from the checkpoint for ``job_name``.

    Spark replays the last micro-batch after a failure. A batch's writes are committed atomically with its ID, so a
    replay is either skipped or sees no output from the failed attempt. Jobs can share a store if run sequentially.
    """
    spark = stream.sparkSession
    store = TableStore(spark, store_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(job_name, -1):
            # Already committed, but a stateful query must still evaluate the batch to advance its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark), store.update(**{job_name: batch_id}) as transaction:
            apply_batch(batch_df, store, transaction)

    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/progress/{job_name}"
    )
    query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if store.mark(job_name) is None:
        with store.update() as transaction:
            apply_batch(create_empty_df(spark, stream.schema), store, transaction)
    return store

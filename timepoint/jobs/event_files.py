"""Jobs that export events as sorted CSV in the format accepted by the delay loader."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from timepoint.analysis import synthetic
from timepoint.errors import EmptyInputError
from timepoint.functions.text import blank_as_null
from timepoint.sources.exports import write_export
from timepoint.sources.network import Network
from timepoint.sources.schemas import EVENT_COLUMNS
from timepoint.sources.scratch import materialize

_ID_SORT_COLUMNS = ("route_id", "trip_id", "stop_id")


def export_events(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Export the full event table as ``delay_events``, sorted by date, route, trip and stop."""
    write_export(
        sort_for_export(Network(spark, data_dir).delays), output_dir, "delay_events"
    )


def generate_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    size: int | None = synthetic.DEFAULT_SAMPLE_SIZE,
    seed: int = synthetic.DEFAULT_SEED,
    service_date: date = synthetic.DEFAULT_SERVICE_DATE,
) -> DataFrame:
    """Generate synthetic events from the timetable and export them as ``delays_sample``."""
    network = Network(spark, data_dir)
    arrivals = synthetic.sample_arrivals(network.stop_times, network.trips, size, seed)
    events = materialize(synthetic.generate_delay_events(arrivals, seed, service_date))
    if events.isEmpty():
        raise EmptyInputError(
            f"there is no arrival of a known trip to draw from in {data_dir}"
        )
    write_export(sort_for_export(events), output_dir, "delays_sample")
    return events


def sort_for_export(events: DataFrame) -> DataFrame:
    """Sort events with nulls last. Empty ids are treated as null, matching their CSV representation.

    The input partition id is the tiebreaker, which lets the sort split a skewed key across partitions.
    """
    sort_keys = [asc_nulls_last(name) for name in ("service_date", *_ID_SORT_COLUMNS)]
    return (
        events.withColumns({name: blank_as_null(name) for name in _ID_SORT_COLUMNS})
        .withColumn("read_by", spark_partition_id())
        .orderBy(*sort_keys, "read_by")
        .select(*EVENT_COLUMNS)
    )

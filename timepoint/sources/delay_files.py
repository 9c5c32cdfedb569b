"""Parse raw delay CSVs into typed events and rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, lit, size, when

from timepoint.functions import with_pushdown_barrier
from timepoint.functions.text import parse_iso_date, parse_minutes
from timepoint.sources.csv_text import split_into_blocks, header_names, parse_blocks
from timepoint.sources.schemas import EVENT_COLUMNS

_LINEAGE_COLUMNS = ("file_id", "record_no", "feed_name")
_REQUIRED_COLUMNS = [name for name in EVENT_COLUMNS if name != "route_id"]

ACCEPTED_COLUMNS = (*_LINEAGE_COLUMNS, *EVENT_COLUMNS)
REJECTED_COLUMNS = (*_LINEAGE_COLUMNS, "fault", "raw_record")


def validate_records(files: DataFrame) -> DataFrame:
    """Parse every record and set ``fault`` to its first validation error, or null. Times and IDs are unchanged."""
    blocks = (
        split_into_blocks(files.select("file_id", "feed_name", "csv_text"), "csv_text")
        .withColumn("n_columns", size(header_names()))
        .withColumn(
            "lacks_column",
            size(array_except(lit(_REQUIRED_COLUMNS), header_names())) > 0,
        )
        .repartition("file_id", "first_record_no")
    )
    records = parse_blocks(blocks, EVENT_COLUMNS).withColumns(
        {
            "date": parse_iso_date(col("service_date")),
            "minutes": parse_minutes(col("delay_min")),
        }
    )
    error_code = (
        when(col("lacks_column"), "bad_header")
        .when(col("n_fields") != col("n_columns"), "field_count")
        .when(col("service_date").isNotNull() & col("date").isNull(), "bad_date")
        .when(col("delay_min").isNotNull() & col("minutes").isNull(), "bad_delay")
    )
    return (
        records.withColumn("fault", with_pushdown_barrier(error_code))
        .withColumns(
            {
                "service_date": col("date"),
                "delay_min": col("minutes"),
                "raw_record": when(col("fault").isNotNull(), col("raw_record")),
            }
        )
        .select(*_LINEAGE_COLUMNS, *EVENT_COLUMNS, "fault", "raw_record")
    )


def select_valid_events(records: DataFrame) -> DataFrame:
    """Return the valid events from the output of :func:`validate_records`."""
    return records.filter(col("fault").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(records: DataFrame) -> DataFrame:
    """Return the invalid records with the lineage, error code and raw text that the sender needs to fix them."""
    return records.filter(col("fault").isNotNull()).select(*REJECTED_COLUMNS)

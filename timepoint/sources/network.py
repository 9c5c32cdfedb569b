"""Read a network directory: one timetable and its delay events, as ``<table>.parquet`` files or directories."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timepoint.errors import MissingInputError
from timepoint.sources import schemas
from timepoint.sources.conform import conform_to_schema, read_parquet_schema
from timepoint.sources.files import StoragePath
from timepoint.sources.frames import create_empty_df

NETWORK_TABLES = {**schemas.TIMETABLE, "delays": schemas.EVENTS}

_SCHEMAS = {**NETWORK_TABLES, "delay_updates": schemas.MESSAGES, **schemas.PASSENGERS}
_OPTIONAL_TABLES = (
    "calendar",
    "calendar_dates",
    "delays",
    "delay_updates",
    *schemas.PASSENGERS,
)

# Columns that GTFS allows a publisher to omit.
_OPTIONAL_COLUMNS = {
    "routes": ("route_short_name", "route_long_name"),
    "trips": ("trip_headsign", "direction_id", "block_id"),
    "stops": ("stop_desc", "location_type", "parent_station"),
    "stop_times": ("departure_time",),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _table_property(name: str) -> property:
    return property(lambda network: network.table(name), doc=f"The ``{name}`` table.")


class Network:
    """Reader for a network directory. Missing tables read as empty, except for the four required timetable tables."""

    routes = _table_property("routes")
    trips = _table_property("trips")
    stops = _table_property("stops")
    stop_times = _table_property("stop_times")
    calendar = _table_property("calendar")
    calendar_dates = _table_property("calendar_dates")
    delays = _table_property("delays")
    delay_updates = _table_property("delay_updates")
    ridership = _table_property("ridership")
    transfers = _table_property("transfers")

    def __init__(self, spark: SparkSession, data_dir: str):
        if not StoragePath(spark, data_dir).exists():
            raise MissingInputError(f"there is no network folder at {data_dir}")
        self.spark = spark
        self.data_dir = data_dir

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, table_path(self.data_dir, name)).exists()

    def loaded_tables(self) -> list[str]:
        """Return the sorted names of the timetable and event tables that exist."""
        return sorted(filter(self.has, NETWORK_TABLES))

    def table(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema. Fail if a required column is missing."""
        if self.has(name):
            path = table_path(self.data_dir, name)
            raw_df = self.spark.read.schema(
                read_parquet_schema(self.spark, path) or _SCHEMAS[name]
            ).parquet(path)
            return conform_to_schema(
                raw_df, _SCHEMAS[name], path, _OPTIONAL_COLUMNS.get(name, ())
            )
        if name in _OPTIONAL_TABLES:
            return create_empty_df(self.spark, _SCHEMAS[name])
        raise MissingInputError(
            f"the timetable table '{name}' is missing from {self.data_dir}; load a feed first"
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL over the loaded tables, extra columns included. ``:name`` markers are bound as values."""
        for name in _SCHEMAS:
            if self.has(name):
                self.spark.read.parquet(
                    table_path(self.data_dir, name)
                ).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
        return self.spark.sql(statement, args=dict(parameters or {}))

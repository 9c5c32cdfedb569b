"""Explicit table schemas. Types are never inferred, so IDs such as ``007`` and ``NA`` remain strings."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
BYTES = BinaryType()
TEXT_ARRAY = ArrayType(TEXT)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_NAMED_ROUTE = schema(route_id=TEXT, route_short_name=TEXT, route_long_name=TEXT)

TIMETABLE = {
    "routes": schema(_NAMED_ROUTE, route_type=INT),
    "trips": schema(
        trip_id=TEXT,
        route_id=TEXT,
        service_id=TEXT,
        trip_headsign=TEXT,
        direction_id=INT,
        block_id=TEXT,
    ),
    "stops": schema(
        stop_id=TEXT,
        stop_name=TEXT,
        stop_desc=TEXT,
        stop_lat=DOUBLE,
        stop_lon=DOUBLE,
        location_type=INT,
        parent_station=TEXT,
    ),
    "stop_times": schema(
        trip_id=TEXT,
        arrival_time=TEXT,
        departure_time=TEXT,
        stop_id=TEXT,
        stop_sequence=INT,
    ),
    "calendar": schema(
        service_id=TEXT, **dict.fromkeys(WEEKDAYS, INT), start_date=DATE, end_date=DATE
    ),
    "calendar_dates": schema(service_id=TEXT, exception_date=DATE, exception_type=INT),
}

EVENTS = schema(
    service_date=DATE,
    trip_id=TEXT,
    stop_id=TEXT,
    route_id=TEXT,
    planned_arrival=TEXT,
    actual_arrival=TEXT,
    delay_min=INT,
    reason=TEXT,
)
EVENT_COLUMNS = tuple(EVENTS.names)

_LEG = schema(
    trip_id=TEXT,
    board_stop_id=TEXT,
    board_time=TEXT,
    alight_stop_id=TEXT,
    alight_time=TEXT,
)
PASSENGERS = {
    "ridership": schema(
        journey_id=LONG, service_date=DATE, passengers=INT, legs=ArrayType(_LEG)
    ),
    "transfers": schema(from_stop_id=TEXT, to_stop_id=TEXT, min_transfer_time=INT),
}

LOADED_EVENTS = schema(schema(file_id=LONG, record_no=LONG, feed_name=TEXT), EVENTS)
MESSAGES = schema(schema(update_id=LONG, issued_at=INSTANT, change_type=TEXT), EVENTS)
ARCHIVES = schema(archive_id=LONG, feed_name=TEXT, fetched_at=INSTANT, zip_bytes=BYTES)
DELAY_FILES = schema(file_id=LONG, feed_name=TEXT, received_at=INSTANT, csv_text=TEXT)

_PUNCTUALITY_METRICS = schema(
    avg_delay_min=DOUBLE, share_over_5min=DOUBLE, share_on_time_or_early=DOUBLE
)
_ROUTE_SCHEDULE = schema(TIMETABLE["routes"], n_trips=LONG)
_ROUTE_IMPACT = schema(schema(n_events=LONG), _PUNCTUALITY_METRICS, impact_score=DOUBLE)
_STOP_ACTIVITY = schema(
    stop_id=TEXT, stop_name=TEXT, stop_lat=DOUBLE, stop_lon=DOUBLE, n_arrivals=LONG
)
_DELAY_MEASURES = schema(schema(n_delay_events=LONG), _PUNCTUALITY_METRICS)

EXPORTS = {
    "route_schedule_kpis": _ROUTE_SCHEDULE,
    "stop_activity_kpis": _STOP_ACTIVITY,
    "delay_kpis_route": schema(_NAMED_ROUTE, _DELAY_MEASURES),
    "route_delay_kpis": schema(_NAMED_ROUTE, _ROUTE_IMPACT),
    "hour_delay_kpis": schema(
        hour=INT, n_events=LONG, avg_delay_min=DOUBLE, share_over_5min=DOUBLE
    ),
    "prioritized_routes": schema(
        _ROUTE_SCHEDULE,
        _ROUTE_IMPACT,
        norm_impact=DOUBLE,
        norm_trips=DOUBLE,
        norm_share_over_5=DOUBLE,
        priority_score=DOUBLE,
    ),
    "stop_hotspot_kpis": schema(
        _STOP_ACTIVITY,
        _DELAY_MEASURES,
        impact_score=DOUBLE,
        norm_impact=DOUBLE,
        norm_arrivals=DOUBLE,
        hotspot_score=DOUBLE,
    ),
    "scenario_routes_delay": schema(
        _NAMED_ROUTE,
        _ROUTE_IMPACT,
        baseline_total_delay_min=DOUBLE,
        is_improved=FLAG,
        scenario_avg_delay_min=DOUBLE,
        scenario_total_delay_min=DOUBLE,
    ),
    "scenario_summary": schema(metric=TEXT, value=DOUBLE),
    "delay_events": EVENTS,
    "delays_sample": EVENTS,
}

"""Data quality checks for problems that the metrics would silently drop or miscount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from timepoint.functions import with_pushdown_barrier
from timepoint.functions.draws import row_hash
from timepoint.functions.numbers import sum_or_zero
from timepoint.functions.service_time import (
    format_service_time,
    is_service_time,
    service_seconds,
    shift_seconds,
    with_valid_seconds,
)
from timepoint.operators.reshape import drop_nulls, with_membership_flag, union_tables
from timepoint.operators.sieve import split_by_bloom_filter
from timepoint.sources.schemas import EVENT_COLUMNS
from timepoint.sources.scratch import materialize

# Maps each timetable check to the table whose rows it counts.
_TIMETABLE_CHECKS = {
    "route_without_trips": "routes",
    "trip_unknown_route": "trips",
    "trip_unknown_service": "trips",
    "trip_without_stop_times": "trips",
    "stop_unserved": "stops",
    "arrival_unknown_trip": "stop_times",
    "arrival_unknown_stop": "stop_times",
    "arrival_bad_time": "stop_times",
    "arrival_repeated_sequence": "stop_times",
    "arrival_runs_backwards": "stop_times",
}


def audit_timetable(
    routes: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    stop_times: DataFrame,
    calendar: DataFrame,
    calendar_dates: DataFrame,
) -> DataFrame:
    """Run ten referential integrity and value checks, returning the violation count and table size for each."""
    services = calendar.select("service_id").unionByName(
        calendar_dates.select("service_id")
    )
    is_invalid_time = ~coalesce(is_service_time("arrival_time"), lit(False))
    sequence_counts = (
        drop_nulls(stop_times, "trip_id", "stop_sequence")
        .groupBy("trip_id", "stop_sequence")
        .count()
    )
    n_listed = col("n_listed")
    n_unused = col("n_unused")
    n_unknown = col("n_unknown")
    check_counts = [
        _select_check_counts(
            _check_referential_integrity(routes, trips, "route_id"),
            {
                "routes": n_listed,
                "route_without_trips": n_unused,
                "trip_unknown_route": n_unknown,
            },
        ),
        _select_check_counts(
            _check_referential_integrity(services, trips, "service_id"),
            {"trip_unknown_service": n_unknown},
        ),
        _select_check_counts(
            _check_referential_integrity(trips, stop_times, "trip_id"),
            {
                "trips": n_listed,
                "trip_without_stop_times": n_unused,
                "arrival_unknown_trip": n_unknown,
            },
        ),
        _select_check_counts(
            _check_referential_integrity(stops, stop_times, "stop_id"),
            {
                "stops": n_listed,
                "stop_unserved": n_unused,
                "arrival_unknown_stop": n_unknown,
            },
        ),
        _select_check_counts(
            stop_times, {"stop_times": lit(1), "arrival_bad_time": is_invalid_time}
        ),
        _select_check_counts(
            sequence_counts, {"arrival_repeated_sequence": col("count") - 1}
        ),
        _select_check_counts(
            _count_out_of_order_arrivals(stop_times), {"arrival_runs_backwards": lit(1)}
        ),
    ]
    checks = [
        struct(
            lit(check).alias("check_name"),
            sum_or_zero(check).alias("n_rows"),
            sum_or_zero(table).alias("n_checked"),
        )
        for check, table in _TIMETABLE_CHECKS.items()
    ]
    return (
        union_tables(check_counts, fill_missing=True)
        .agg(array(*checks).alias("checks"))
        .select(inline("checks"))
    )


def _select_check_counts(df: DataFrame, counts: Mapping[str, Column]) -> DataFrame:
    return df.select(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _check_referential_integrity(
    parent: DataFrame, child: DataFrame, key: str
) -> DataFrame:
    """Count unreferenced parent rows and orphaned child rows with one aggregation instead of two anti joins."""
    tagged_keys = union_tables(
        table.select(key, lit(table is parent).alias("lists"))
        for table in (parent, child)
    )
    parent_count = count_if("lists")
    child_count = count_if(~col("lists"))
    return tagged_keys.groupBy(key).agg(
        parent_count.alias("n_listed"),
        when(child_count == 0, parent_count).alias("n_unused"),
        when((parent_count == 0) | col(key).isNull(), child_count).alias("n_unknown"),
    )


def _count_out_of_order_arrivals(stop_times: DataFrame) -> DataFrame:
    """Return arrivals timed before a preceding stop of their trip. The window holds one row per trip and second."""
    arrivals = with_valid_seconds(
        drop_nulls(stop_times, "trip_id", "stop_sequence"),
        "arrival_time",
        "arrival_sec",
    )
    time_key = ["trip_id", "arrival_sec"]
    later_window = (
        Window.partitionBy("trip_id")
        .orderBy(desc("arrival_sec"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_times = (
        arrivals.groupBy(*time_key)
        .agg(
            F.min("stop_sequence").alias("first_position"),
            F.max("stop_sequence").alias("last_position"),
        )
        .withColumn("later_time_from", F.min("first_position").over(later_window))
        .filter(col("last_position") > col("later_time_from"))
    )
    return arrivals.join(materialize(out_of_order_times), time_key).filter(
        col("stop_sequence") > col("later_time_from")
    )


def audit_events(
    delays: DataFrame, trips: DataFrame, routes: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Count events per date that are duplicated, lack a delay, are inconsistent or do not match the timetable.

    Aggregating between lookups means that trips are joined once per run and routes once per day. The events are
    scanned separately for each kind of check, so each one shuffles only the columns it needs.
    """
    expected_sec = shift_seconds("planned_sec", "delay_min")
    events = delays.withColumn(
        "planned_sec", with_pushdown_barrier(service_seconds("planned_arrival"))
    )
    scheduled = with_valid_seconds(stop_times, "arrival_time", "planned_sec")
    call_key = ["trip_id", "stop_id", "planned_sec"]
    unscheduled = events.join(scheduled.select(*call_key).distinct(), call_key, "anti")
    per_run = _count_violations(
        events.withColumn("n_events", lit(1)).select(
            *EVENT_COLUMNS, "planned_sec", "n_events"
        ),
        ["service_date", "trip_id", "route_id"],
        n_no_delay=col("delay_min").isNull(),
        n_time_mismatch=service_seconds("actual_arrival") != expected_sec,
    )
    known_trips = trips.select("trip_id", struct("route_id").alias("trip"))
    per_route = _count_violations(
        per_run.join(known_trips, "trip_id", "left"),
        ["service_date", "route_id"],
        n_unknown_trip=col("trip").isNull(),
        n_route_mismatch=col("trip.route_id") != col("route_id"),
    )
    per_date = _count_violations(
        with_membership_flag(per_route, routes.select("route_id"), "is_known"),
        ["service_date"],
        n_unknown_route=~col("is_known"),
    )
    counts = [
        per_date,
        _count_duplicates(delays),
        unscheduled.select("service_date", lit(1).alias("n_unscheduled")),
    ]
    return _count_violations(
        union_tables(counts, fill_missing=True), ["service_date"]
    ).select(
        "service_date",
        "n_events",
        "n_repeats",
        "n_no_delay",
        "n_unknown_trip",
        "n_unknown_route",
        "n_route_mismatch",
        "n_unscheduled",
        "n_time_mismatch",
    )


def _count_duplicates(delays: DataFrame) -> DataFrame:
    """Return the date and ``n_repeats`` of candidate duplicates, found by hash and then compared as full rows."""
    event_hash = row_hash(*EVENT_COLUMNS)
    duplicate_hashes = materialize(
        delays.groupBy(event_hash.alias("hash"))
        .count()
        .filter(col("count") > 1)
        .select("hash")
    )
    candidates, _ = split_by_bloom_filter(delays, event_hash, duplicate_hashes)
    row_counts = candidates.groupBy(*EVENT_COLUMNS).count()
    return row_counts.select("service_date", (col("count") - 1).alias("n_repeats"))


def _count_violations(
    df: DataFrame, group_key: list[str], **conditions: Column
) -> DataFrame:
    """Sum the existing ``n_*`` columns per group and count the events that match each of ``conditions``."""
    counts = {name: col(name) for name in df.columns if name.startswith("n_")}
    counts |= {
        name: when(condition, col("n_events")) for name, condition in conditions.items()
    }
    return df.groupBy(*group_key).agg(
        *(sum_or_zero(count).alias(name) for name, count in counts.items())
    )


def check_arrival_consistency(delays: DataFrame) -> DataFrame:
    """Shift each event's planned arrival by its delay and flag whether the result matches the actual arrival."""
    shifted = delays.withColumn(
        "shifted_sec", shift_seconds(service_seconds("planned_arrival"), "delay_min")
    )
    return shifted.select(
        "service_date",
        "trip_id",
        "stop_id",
        "planned_arrival",
        "actual_arrival",
        "delay_min",
        format_service_time("shifted_sec").alias("shifted_arrival"),
        (col("shifted_sec") == service_seconds("actual_arrival")).alias(
            "matches_actual"
        ),
    )

"""Scheduled headways: the gaps between successive arrivals of one route at one stop.

Arrivals are pre-aggregated per second before sorting. This limits each window partition to one row per second of the
service day, even at busy stops. Additional arrivals in the same second count as gaps of zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lag,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
)

from timepoint.functions.service_time import HOUR, MINUTE, with_valid_seconds
from timepoint.operators.quantiles import (
    mean,
    observed_quantile,
    quantile,
    value_counts,
)
from timepoint.operators.reshape import drop_nulls, repeat_rows, repartition_for_fanout
from timepoint.sources.scratch import materialize


def headways(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the gap before each arrival except a route's first at a stop, pooling all services and directions."""
    gaps = repeat_rows(compute_pooled_gaps(stop_times, trips), "n_gaps")
    return gaps.select(
        "route_id",
        "stop_id",
        "arrival_sec",
        (col("gap_sec") / MINUTE).alias("headway_min"),
    )


def compute_pooled_gaps(
    stop_times: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the gaps of :func:`headways` in compact form, as a length ``gap_sec`` and a count ``n_gaps``."""
    arrivals = _parse_arrival_times(stop_times, scope).join(
        drop_nulls(trips, "route_id"), [*scope, "trip_id"]
    )
    return _compute_gaps(arrivals, ["stop_id", "route_id", *scope])


def headway_stats(
    stop_times: DataFrame, trips: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, exact median, minimum and maximum of each route's headways across all its stops.

    Pooling services and directions understates passenger wait times; see :func:`daily_headways`.
    """
    return _summarize_gaps(
        compute_pooled_gaps(stop_times, trips, scope), [*scope, "route_id"]
    )


def compute_headway_quantiles(
    stop_times: DataFrame, trips: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the p50 and p90 headway per route type and hour of the later arrival."""
    route_gap_counts = (
        compute_pooled_gaps(stop_times, trips)
        .groupBy(
            "route_id",
            floor(col("arrival_sec") / HOUR).cast("int").alias("hour"),
            "gap_sec",
        )
        .agg(F.sum("n_gaps").alias("n_gaps"))
        .join(routes.select("route_id", "route_type"), "route_id", "left")
    )
    group_key = ["route_type", "hour"]
    return (
        value_counts(route_gap_counts, group_key, "gap_sec", "n_gaps")
        .groupBy(*group_key)
        .agg(
            F.sum("n").alias("n_headways"),
            (observed_quantile(0.5) / MINUTE).alias("p50_min"),
            (observed_quantile(0.9) / MINUTE).alias("p90_min"),
        )
    )


def daily_headways(
    stop_times: DataFrame, trips: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Compute passenger-facing headways per route, direction and date. Duplicate timetable rows count once.

    Dates on which a route runs the same services have the same headways, so they are computed for one such date and
    copied to the rest. The timetable then fans out by a few service patterns rather than by every calendar date.
    """
    service_key = ["route_id", "service_id"]
    date_key = ["route_id", "service_date"]
    service_patterns = materialize(_group_dates_by_service_pattern(trips, service_days))
    # Spark's skew join optimization applies only if both sides come directly from a shuffle, not from an aggregate.
    service_dates = materialize(
        service_patterns.select(*date_key, explode("services").alias("service_id"))
        .groupBy(*service_key)
        .agg(collect_list("service_date").alias("dates"))
    )
    dated_trips = materialize(
        trips.join(service_dates, service_key).select(
            "trip_id", "route_id", "direction_id", "dates"
        )
    )
    arrivals = (
        _parse_arrival_times(stop_times)
        .distinct()
        .join(dated_trips, "trip_id")
        .withColumn("service_date", explode("dates"))
    )
    partition_key = ["stop_id", *date_key, "direction_id"]
    stats = _summarize_gaps(
        _compute_gaps(arrivals, partition_key), [*date_key, "direction_id"]
    )
    return stats.join(service_patterns, date_key).select(
        "route_id",
        "direction_id",
        explode("dates_alike").alias("service_date"),
        "n_headways",
        "avg_headway_min",
        "median_headway_min",
        "max_headway_min",
    )


def _group_dates_by_service_pattern(
    trips: DataFrame, service_days: DataFrame
) -> DataFrame:
    """Group each route's dates by active ``services``, returning the first date and all dates as ``dates_alike``.

    Many routes share the same set of services, so the calendar is joined once per distinct set. The collected
    arrays are bounded by the size of the calendar tables, not by the number of trips.
    """
    service_days = materialize(service_days)
    sorted_service_ids = sort_array(collect_list("service_id"))
    route_service_sets = (
        drop_nulls(trips, "route_id")
        .select("route_id", "service_id")
        .distinct()
        .join(service_days, "service_id", "semi")
        .groupBy("route_id")
        .agg(sorted_service_ids.alias("mix"))
        .withColumn("mix_id", sha2(to_json("mix"), 256))
    )
    service_patterns = (
        repartition_for_fanout(
            route_service_sets.select("mix_id", "mix").distinct(), "mix_id"
        )
        .select("mix_id", explode("mix").alias("service_id"))
        .join(service_days, "service_id")
        .groupBy("mix_id", "service_date")
        .agg(sorted_service_ids.alias("services"))
        .groupBy("mix_id", "services")
        .agg(
            F.min("service_date").alias("service_date"),
            collect_list("service_date").alias("dates_alike"),
        )
    )
    return route_service_sets.join(service_patterns, "mix_id").drop("mix_id", "mix")


def _parse_arrival_times(stop_times: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    arrivals = with_valid_seconds(
        drop_nulls(stop_times, "stop_id"), "arrival_time", "arrival_sec"
    )
    return arrivals.select(*scope, "trip_id", "stop_id", "arrival_sec")


def _compute_gaps(arrivals: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    previous_arrival_sec = lag("arrival_sec").over(
        Window.partitionBy(*partition_key).orderBy("arrival_sec")
    )
    gap_from_previous = struct(
        col("gap_before").alias("gap_sec"), lit(1).cast("long").alias("n_gaps")
    )
    same_second_gaps = struct(
        lit(0).cast("long").alias("gap_sec"), (col("n_arrivals") - 1).alias("n_gaps")
    )
    return (
        arrivals.groupBy(*partition_key, "arrival_sec")
        .agg(count("*").alias("n_arrivals"))
        .withColumn("gap_before", col("arrival_sec") - previous_arrival_sec)
        .select(
            *partition_key,
            "arrival_sec",
            inline(array(gap_from_previous, same_second_gaps)),
        )
        .filter(col("gap_sec").isNotNull() & (col("n_gaps") > 0))
    )


def _summarize_gaps(gaps: DataFrame, group_key: Sequence[str]) -> DataFrame:
    return (
        value_counts(gaps, group_key, "gap_sec", "n_gaps")
        .groupBy(*group_key)
        .agg(
            F.sum("n").alias("n_headways"),
            (mean() / MINUTE).alias("avg_headway_min"),
            (quantile(0.5) / MINUTE).alias("median_headway_min"),
            (F.min("value") / MINUTE).alias("min_headway_min"),
            (F.max("value") / MINUTE).alias("max_headway_min"),
        )
    )

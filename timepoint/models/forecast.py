"""Forecast each route's daily mean delay for the coming week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from timepoint.models.history import HELD_OUT_DAYS, first_held_out_day, is_weekend
from timepoint.operators.reshape import drop_nulls
from timepoint.operators.totals import with_totals
from timepoint.sources.scratch import materialize


def forecast_route_delays(delays: DataFrame) -> DataFrame:
    """Return forecast and actual delays in the held-out week for every route seen in the training period.

    The forecast is the network's weekday or weekend baseline plus the route's mean residual from those baselines.
    A consistent residual is applied in full, regardless of size. It is shrunk towards zero as its standard error
    across the route's days grows, for example after a one-off disruption.
    """
    holdout_start = first_held_out_day(delays)
    daily = materialize(
        drop_nulls(delays, "route_id", "service_date", "delay_min")
        .groupBy("route_id", "service_date")
        .agg(
            count("*").alias("n_delays"),
            avg("delay_min").alias("avg_delay_min"),
            F.sum("delay_min").alias("minutes"),
        )
    )
    day_types = {"weekday": ~is_weekend(), "weekend": is_weekend(), "any": lit(True)}
    network_sums = {
        f"{day_type}_{metric}": (F.sum, when(condition, col(metric)))
        for day_type, condition in day_types.items()
        for metric in ("minutes", "n_delays")
    }
    weekday_avg, weekend_avg, overall_avg = (
        try_divide(f"{name}_minutes", f"{name}_n_delays") for name in day_types
    )
    baseline = coalesce(
        when(is_weekend(), weekend_avg).otherwise(weekday_avg), overall_avg
    )
    residual = col("avg_delay_min") - baseline
    mean, mean_square = (
        F.sum(value * col("n_delays")) / F.sum("n_delays")
        for value in (residual, residual**2)
    )
    variance_of_mean = greatest(mean_square - mean**2, lit(0.0)) / greatest(
        count("*") - 1, lit(1)
    )
    route_effect = zeroifnull(try_divide(mean**3, mean**2 + variance_of_mean))
    return (
        with_totals(daily.filter(col("service_date") < holdout_start), network_sums)
        .groupBy("route_id", *network_sums)
        .agg(route_effect.alias("excess"))
        .withColumn(
            "service_date",
            explode(
                sequence(holdout_start, date_add(holdout_start, HELD_OUT_DAYS - 1))
            ),
        )
        .join(daily, ["route_id", "service_date"], "left")
        .select(
            "route_id",
            "service_date",
            coalesce("n_delays", lit(0)).alias("n_delays"),
            "avg_delay_min",
            (baseline + col("excess")).alias("forecast_delay_min"),
        )
    )

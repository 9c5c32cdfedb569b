"""Predict a vehicle's delay at the end of its run from its current delay."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    first,
    floor,
    lit,
    sqrt,
    try_divide,
    when,
)

from timepoint.analysis.propagation import CALL_KEY, RUN_KEY, calls, get_run_endpoints
from timepoint.functions.numbers import clip
from timepoint.functions.service_time import HOUR, MINUTE
from timepoint.models.history import (
    first_held_out_day,
    is_weekend,
    linear_score,
    with_historical_rates,
)
from timepoint.operators.groups import apply_per_group
from timepoint.sources.scratch import materialize

_GROUPINGS = {
    "on_route": ["route_id"],
    "from_stop": ["route_id", "direction_id", "stop_id"],
    "at_hour": ["is_weekend", "hour"],
}
_FEATURES = [*_GROUPINGS, "exposure", "minutes_early"]
_PRIOR_EXPOSURE = 100.0
_RIDGE_PENALTY = 1e-3


def predict_end_delays(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Predict the final delay from each held-out call, excluding the last call of each run.

    A linear regression predicts the additional delay. This scales roughly with the square root of the remaining
    scheduled time, at a rate learned by route, current stop and time of week.
    """
    is_held_out = col("service_date") >= first_held_out_day(delays)
    is_last = (col("planned_sec") == col("end_sec")) & (
        col("stop_id") == col("end_stop_id")
    )
    delay_delta = col("end_delay_min").cast("double") - col("delay_min")
    en_route_calls = materialize(
        _calls_with_run_ends(delays, trips)
        .filter(~is_last)
        .select(
            *CALL_KEY,
            "delay_min",
            "end_delay_min",
            "route_id",
            "direction_id",
            is_weekend().alias("is_weekend"),
            floor(col("planned_sec") / HOUR).alias("hour"),
            sqrt((col("end_sec") - col("planned_sec")) / MINUTE).alias("exposure"),
            when(~is_held_out, delay_delta).alias("outcome"),
        )
    )
    [overall_rate] = (
        en_route_calls.filter(~is_held_out)
        .agg(try_divide(F.sum("outcome"), F.sum("exposure")))
        .first()
    )
    features_df = with_historical_rates(
        en_route_calls, _GROUPINGS, overall_rate or 0.0, _PRIOR_EXPOSURE
    ).withColumns(
        {name: col(name) * col("exposure") for name in _GROUPINGS}
        | {"minutes_early": clip(-col("delay_min").cast("double"), 0.0)}
    )
    expected_delta = (
        lit(0.0) if overall_rate is None else _fit(features_df.filter(~is_held_out))
    )
    return features_df.filter(is_held_out).select(
        *CALL_KEY,
        "delay_min",
        "end_delay_min",
        (col("delay_min") + expected_delta).alias("predicted_end_delay_min"),
    )


def _calls_with_run_ends(delays: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each call with its trip's route and direction, and the time, stop and delay of its run's last call."""
    trip_routes = trips.select("trip_id", "route_id", "direction_id")
    end_cols = {
        "end_sec": "planned_sec",
        "end_stop_id": "stop_id",
        "end_delay_min": "delay_min",
    }
    run_window_desc = Window.partitionBy(*RUN_KEY).orderBy(
        desc("planned_sec"), desc("stop_id")
    )

    def enrich_via_window(events: DataFrame) -> DataFrame:
        end_values = {
            end_col: first(source_col).over(run_window_desc)
            for end_col, source_col in end_cols.items()
        }
        return (
            calls(events).withColumns(end_values).join(trip_routes, "trip_id", "left")
        )

    def enrich_via_join(events: DataFrame) -> DataFrame:
        calls_df = materialize(calls(events))
        runs = (
            get_run_endpoints(calls_df)
            .select(*RUN_KEY, *end_cols)
            .join(trip_routes, "trip_id", "left")
        )
        return calls_df.join(materialize(runs), list(RUN_KEY))

    events = materialize(
        delays.select(*RUN_KEY, "stop_id", "planned_arrival", "delay_min")
    )
    return apply_per_group(events, "trip_id", enrich_via_window, enrich_via_join)


def _fit(training: DataFrame) -> Column:
    """Fit a ridge regression using the normal equations, computing the required moments in a single aggregation."""
    terms = [lit(1.0), *map(col, _FEATURES)]
    products = training.agg(
        *(avg(a * b) for a in terms for b in [*terms, col("outcome")])
    ).first()
    moments = np.reshape(products, (len(terms), -1))
    intercept, *coefficients = np.linalg.solve(
        moments[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:, -1]
    )
    return linear_score(intercept, coefficients, _FEATURES)

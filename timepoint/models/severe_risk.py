"""Predict the probability that a planned arrival will be severely late, before the service day starts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    log1p,
    rint,
    when,
)

from timepoint.analysis.propagation import CALL_KEY, calls
from timepoint.functions.measures import is_severe
from timepoint.functions.numbers import clip
from timepoint.functions.service_time import HOUR, MINUTE, service_seconds
from timepoint.models.history import (
    first_held_out_day,
    is_weekend,
    linear_score,
    with_historical_rates,
)
from timepoint.sources.scratch import materialize

_GROUPINGS = {
    "on_route": ["route_id"],
    "at_stop": ["stop_id"],
    "at_hour": ["is_weekend", "hour"],
}
_FEATURES = [*_GROUPINGS, "progress"]
_PRIOR_CALLS = 50.0
_DEFAULT_MINUTES_INTO_TRIP = 10.0

# Features are binned to this width for training, so the optimizer iterates over weighted bins instead of calls.
_CELL_SIZE = 0.25


def predict_severe_risk(
    delays: DataFrame, trips: DataFrame, stop_times: DataFrame
) -> DataFrame:
    """Predict the probability of a severe delay (``risk``) for each held-out call.

    The logistic regression uses the historical log-odds of a severe delay by route, stop and time of week, plus
    the scheduled time since the start of the trip.
    """
    is_held_out = col("service_date") >= first_held_out_day(delays)
    trip_starts = stop_times.groupBy("trip_id").agg(
        F.min(service_seconds("arrival_time")).alias("start_sec")
    )
    planned_trips = trips.select("trip_id", "route_id").join(
        trip_starts, "trip_id", "left"
    )
    minutes_into_trip = clip((col("planned_sec") - col("start_sec")) / MINUTE, 0.0)
    features_df = materialize(
        calls(delays)
        .join(materialize(planned_trips), "trip_id", "left")
        .select(
            *CALL_KEY,
            "route_id",
            is_severe().alias("is_severe"),
            is_weekend().alias("is_weekend"),
            floor(col("planned_sec") / HOUR).alias("hour"),
            log1p(coalesce(minutes_into_trip, lit(_DEFAULT_MINUTES_INTO_TRIP))).alias(
                "progress"
            ),
            lit(1).alias("exposure"),
            when(~is_held_out, is_severe().cast("int")).alias("outcome"),
        )
    )
    [base_rate] = features_df.agg(avg("outcome")).first()
    if base_rate in (None, 0.0, 1.0):
        # Predict a constant risk if the training set is empty or contains only one class.
        risk = lit(0.5 if base_rate is None else base_rate)
    else:
        features_df = with_historical_rates(
            features_df, _GROUPINGS, base_rate, _PRIOR_CALLS
        ).withColumns({name: log(col(name) / (1 - col(name))) for name in _GROUPINGS})
        risk = 1 / (1 + exp(-_fit(features_df.filter(~is_held_out))))
    return features_df.filter(is_held_out).select(
        *CALL_KEY, "is_severe", risk.alias("risk")
    )


def _fit(training: DataFrame) -> Column:
    binned_features = [
        (rint(col(name) / _CELL_SIZE) * _CELL_SIZE).alias(name) for name in _FEATURES
    ]
    bin_counts = materialize(training.groupBy(*binned_features, "outcome").count())
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        bin_counts
    )
    model = LogisticRegression(
        labelCol="outcome", weightCol="count", regParam=1e-4
    ).fit(examples)
    return linear_score(model.intercept, model.coefficients, _FEATURES)

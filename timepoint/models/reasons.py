"""Predict reason codes, so events without a valid code can be attributed to a cause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct

from timepoint.functions.draws import row_hash
from timepoint.functions.measures import REASON_CODES, SEVERE_DELAY_MIN
from timepoint.functions.numbers import clip
from timepoint.models.history import first_held_out_day
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.schemas import EVENT_COLUMNS
from timepoint.sources.scratch import materialize

# Feature sets that define an event's context, from most to least specific.
_BACKOFF_LEVELS = (
    ("is_late", "delay_band", "route_type", "at_station"),
    ("is_late", "delay_band", "route_type"),
    ("is_late", "delay_band"),
    ("is_late",),
)
_MIN_EXAMPLES = 20


def predict_reasons(
    delays: DataFrame, routes: DataFrame, stops: DataFrame
) -> DataFrame:
    """Predict the most frequent code for each held-out event's context: delay band, route type and stop type.

    The features have low cardinality, so a frequency table is the optimal classifier for them and takes one pass
    to build. A context with too few examples backs off to a broader one.
    """
    is_held_out = col("service_date") >= first_held_out_day(delays)
    valid_df = drop_nulls(delays, "delay_min").withColumns(
        {
            "is_late": col("delay_min") > 0,
            "delay_band": clip("delay_min", -SEVERE_DELAY_MIN, SEVERE_DELAY_MIN + 1),
        }
    )
    route_types = routes.select("route_id", "route_type")
    stop_types = stops.select(
        "stop_id", col("parent_station").isNotNull().alias("at_station")
    )

    def with_context(events: DataFrame) -> DataFrame:
        return events.join(route_types, "route_id", "left").join(
            stop_types, "stop_id", "left"
        )

    training = valid_df.filter(~is_held_out & col("reason").isin(*REASON_CODES))
    reason_counts = with_context(
        training.groupBy(
            "route_id", "stop_id", "is_late", "delay_band", "reason"
        ).count()
    )
    top_codes = materialize(_most_frequent_codes(reason_counts))

    events = with_context(valid_df.filter(is_held_out))
    suggestions = [f"suggestion_{level}" for level in range(len(_BACKOFF_LEVELS))]
    for key, name in zip(_context_keys(), suggestions):
        events = events.withColumn("situation", key).join(
            top_codes.toDF("situation", name), "situation", "left"
        )
    return events.select(
        *EVENT_COLUMNS,
        coalesce(*suggestions, lit(REASON_CODES[0])).alias("predicted_reason"),
    )


def _context_keys() -> list[Column]:
    return [
        row_hash(lit(level), *columns) for level, columns in enumerate(_BACKOFF_LEVELS)
    ]


def _most_frequent_codes(reason_counts: DataFrame) -> DataFrame:
    """Return the most frequent code for each context that has enough examples or is at the last backoff level."""
    return (
        reason_counts.groupBy(*_BACKOFF_LEVELS[0], "reason")
        .agg(F.sum("count").alias("n"))
        .select(
            posexplode(array(*_context_keys())).alias("level", "situation"),
            "reason",
            "n",
        )
        .groupBy("level", "situation", "reason")
        .agg(F.sum("n").alias("n"))
        .groupBy("level", "situation")
        .agg(
            F.max(struct("n", "reason"))["reason"].alias("suggestion"),
            F.sum("n").alias("n"),
        )
        .filter(
            (col("n") >= _MIN_EXAMPLES) | (col("level") == len(_BACKOFF_LEVELS) - 1)
        )
        .select("situation", "suggestion")
    )

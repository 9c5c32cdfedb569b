"""Punctuality metrics shared by all reporting levels.

Events are first reduced to *partial aggregates*: five integer counts and sums. These are exactly additive, so they
can be computed before a join, rolled up after it, or accumulated across micro-batches. Means and shares are derived
in the final step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit, try_divide

from timepoint.functions import ColumnOrName, as_column
from timepoint.functions.numbers import clip

# Delays above this many minutes are severe. Delays of zero or less count as on time or early.
SEVERE_DELAY_MIN = 5

# Reason codes reported by vehicles.
REASON_CODES = (
    "on_time",
    "early_departure",
    "vehicle_late",
    "connection_wait",
    "signal_failure",
    "infrastructure_issue",
    "congestion",
)

AGGREGATE_COLUMNS = ("n_events", "n_delays", "delay_sum", "n_severe", "n_on_time")
METRIC_COLUMNS = ("avg_delay_min", "share_over_5min", "share_on_time_or_early")


def is_severe(delay: ColumnOrName = "delay_min") -> Column:
    """Return whether the delay exceeds ``SEVERE_DELAY_MIN``, or null if the delay is null."""
    return as_column(delay) > SEVERE_DELAY_MIN


def is_on_time_or_early(delay: ColumnOrName = "delay_min") -> Column:
    """Return whether the delay is zero or negative, or null if the delay is null."""
    return as_column(delay) <= 0


def partial_agg_exprs() -> list[Column]:
    """Return expressions that reduce events to partial aggregates."""
    return [
        F.count("*").alias("n_events"),
        F.count("delay_min").alias("n_delays"),
        F.sum("delay_min").alias("delay_sum"),
        count_if(is_severe()).alias("n_severe"),
        count_if(is_on_time_or_early()).alias("n_on_time"),
    ]


def merge_agg_exprs() -> list[Column]:
    """Return expressions that merge partial aggregates by summing them."""
    return [F.sum(name).alias(name) for name in AGGREGATE_COLUMNS]


def metric_exprs(
    count_alias: str = "n_events", on_time_share: bool = True
) -> list[Column]:
    """Return expressions that derive the final metrics from partial aggregates.

    Events with a null delay are included in the count and the denominator of both shares, but not in the mean.
    """
    metrics = [
        coalesce("n_events", lit(0)).alias(count_alias),
        try_divide("delay_sum", "n_delays").alias("avg_delay_min"),
        try_divide("n_severe", "n_events").alias("share_over_5min"),
    ]
    if on_time_share:
        metrics.append(
            try_divide("n_on_time", "n_events").alias("share_on_time_or_early")
        )
    return metrics


def delay_impact(
    mean: ColumnOrName = "avg_delay_min", count: ColumnOrName = "n_events"
) -> Column:
    """Return net delay minutes: the mean, floored at zero, times the count. Early arrivals offset late ones."""
    return clip(mean, 0.0) * as_column(count)

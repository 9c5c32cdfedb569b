"""Planned transfers between routes and connections missed because of delays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from timepoint.analysis.propagation import calls
from timepoint.functions.service_time import MINUTE
from timepoint.operators.groups import apply_per_group
from timepoint.operators.ranking import top_n_rows
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.scratch import materialize

_STOP_DATE_KEY = ("stop_id", "service_date")
_CANDIDATE_COLUMNS = ("next_offer", "other_offer")


@dataclass(frozen=True)
class TransferWindow:
    """Minimum transfer time (``least_min``) and maximum planned wait (``most_min``) for a connection, in minutes."""

    least_min: int = 2
    most_min: int = 15

    def is_missed(self, delay: Column, onward_delay: Column) -> Column:
        """Return whether the delays leave too little time to transfer, for a row of :func:`with_connections`."""
        planned_wait = col("onward.planned_sec") - col("planned_sec")
        return (
            planned_wait + (onward_delay.cast("double") - delay) * MINUTE
            < self.least_min * MINUTE
        )


def with_connections(
    routed_calls: DataFrame, change: TransferWindow = TransferWindow()
) -> DataFrame:
    """Add ``onward`` to each call: the first call of another route within the transfer window, or null.

    A self-join of each stop's calls would be quadratic, so they are scanned once in descending time order instead.
    Most stops are processed directly after one shuffle; hubs are first reduced to a few calls per second.
    """

    def find_candidates_by_call(df: DataFrame) -> DataFrame:
        return _find_connection_candidates(df, lit(True), change).select(
            *df.columns, *_CANDIDATE_COLUMNS
        )

    with_candidates = apply_per_group(
        materialize(routed_calls),
        "stop_id",
        find_candidates_by_call,
        partial(_find_candidates_by_second, change=change),
    )
    onward = coalesce(_next_if_other_route(), "other_offer")
    onward_in_window = when(
        onward["planned_sec"] <= col("planned_sec") + change.most_min * MINUTE, onward
    )
    return with_candidates.select(
        *routed_calls.columns, onward_in_window.alias("onward")
    )


def _find_candidates_by_second(
    routed_calls: DataFrame, change: TransferWindow
) -> DataFrame:
    """Add connection candidates to each call, using at most three window rows per second even at busy stops.

    Within a second, only the first call of each of the first two routes can be a connection, and all arrivals
    share one lookup.
    """
    time_key = [*_STOP_DATE_KEY, "planned_sec"]
    first_per_route = top_n_rows(
        routed_calls, 1, ["trip_id"], [*time_key, "route_id"]
    ).drop("rank_no")
    candidates = _find_connection_candidates(
        top_n_rows(first_per_route, 2, ["trip_id"], time_key),
        col("rank_no") == 1,
        change,
    )
    return routed_calls.join(
        candidates.select(*time_key, *_CANDIDATE_COLUMNS), time_key
    )


def _find_connection_candidates(
    routed_calls: DataFrame, needs_lookup: Column, change: TransferWindow
) -> DataFrame:
    """Return the calls matching ``needs_lookup``, each with its earliest reachable call as ``next_offer``.

    Every call is a candidate. In descending time order, ``next_offer`` is the last candidate seen, and
    ``other_offer`` is the last one seen on a different route from ``next_offer``.
    """
    planned_sec = col("planned_sec")
    is_candidate = col("is_offer")
    descending_window = Window.partitionBy(*_STOP_DATE_KEY).orderBy(
        *map(desc, ("second", "is_offer", "trip_id"))
    )

    def lag_ignore_nulls(column: str) -> Column:
        return expr(f"lag({column}) IGNORE NULLS").over(descending_window)

    return (
        routed_calls.withColumn("is_offer", explode(lit([True, False])))
        .filter(is_candidate | needs_lookup)
        .withColumn(
            "second",
            when(is_candidate, planned_sec).otherwise(
                planned_sec + change.least_min * MINUTE
            ),
        )
        .withColumn(
            "offer", when(is_candidate, struct("route_id", "planned_sec", "delay_min"))
        )
        .withColumn("next_offer", lag_ignore_nulls("offer"))
        .withColumn("route_change", when(is_candidate, _next_if_other_route()))
        .withColumn("other_offer", lag_ignore_nulls("route_change"))
        .filter(~is_candidate)
    )


def _next_if_other_route() -> Column:
    return when(col("next_offer.route_id") != col("route_id"), col("next_offer"))


def missed_connections(
    delays: DataFrame, trips: DataFrame, change: TransferWindow = TransferWindow()
) -> DataFrame:
    """Count planned and missed connections per stop."""
    routed_calls = calls(delays).join(
        drop_nulls(trips, "route_id").select("trip_id", "route_id"), "trip_id"
    )
    is_missed = change.is_missed(col("delay_min"), col("onward.delay_min"))
    return (
        drop_nulls(with_connections(routed_calls, change=change), "onward")
        .groupBy("stop_id")
        .agg(count("*").alias("n_connections"), count_if(is_missed).alias("n_missed"))
        .withColumn("share_missed", col("n_missed") / col("n_connections"))
    )

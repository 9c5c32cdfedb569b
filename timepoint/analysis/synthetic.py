"""Synthetic delay events for networks that have no observed delays yet."""

from __future__ import annotations

from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct, when

from timepoint.analysis.schedule import count_arrivals_per_trip
from timepoint.functions.draws import (
    standard_normal,
    uniform,
    uniform_choice,
    uniform_integer,
)
from timepoint.functions.numbers import clip, whole_minutes
from timepoint.functions.service_time import (
    format_service_time,
    service_seconds,
    shift_seconds,
)
from timepoint.operators.sampling import (
    take_exact_sample,
    select_sample_candidates,
    with_row_key,
)
from timepoint.sources.schemas import EVENT_COLUMNS


class DelayClass(NamedTuple):
    """A delay category. Delays are uniform within the bounds, or a clipped standard normal if ``bell_shaped``."""

    weight: float
    least_min: int
    most_min: int
    reasons: tuple[str, ...]
    bell_shaped: bool = False


# Mixture distribution for synthetic events: roughly on time, slightly late, very late and early.
DELAY_CLASSES = (
    DelayClass(0.60, -2, 3, ("on_time",), bell_shaped=True),
    DelayClass(0.25, 1, 5, ("vehicle_late", "connection_wait")),
    DelayClass(0.10, 5, 20, ("signal_failure", "infrastructure_issue", "congestion")),
    DelayClass(0.05, -5, -1, ("early_departure",)),
)

# Defaults for synthetic samples.
DEFAULT_SAMPLE_SIZE = 20_000
DEFAULT_SEED = 42
DEFAULT_SERVICE_DATE = date(2025, 11, 1)


def sample_arrivals(
    stop_times: DataFrame,
    trips: DataFrame,
    size: int | None = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample arrivals of known trips and add a ``row_key``. Return all of them if ``size`` is None."""
    arrivals = stop_times.select("trip_id", "stop_id", "arrival_time")
    trip_routes = trips.select("trip_id", "route_id")
    if size is None:
        return with_row_key(arrivals).join(trip_routes, "trip_id")
    arrivals_per_trip = count_arrivals_per_trip(stop_times, trips)
    population_size, max_trip_size = arrivals_per_trip.agg(
        F.sum("n_arrivals"), F.max("n_arrivals")
    ).first()
    candidates = select_sample_candidates(
        arrivals, population_size or 1, max_trip_size or 1, size, seed
    )
    return take_exact_sample(candidates.join(trip_routes, "trip_id"), size)


def build_planned_events(arrivals: DataFrame, service_date: date) -> DataFrame:
    """Convert scheduled arrivals to events on ``service_date``, with no delay assigned yet."""
    return arrivals.withColumnRenamed("arrival_time", "planned_arrival").withColumn(
        "service_date", lit(service_date)
    )


def generate_delay_events(
    arrivals: DataFrame,
    seed: int = DEFAULT_SEED,
    service_date: date = DEFAULT_SERVICE_DATE,
) -> DataFrame:
    """Generate one event per row of :func:`sample_arrivals`, sampling its delay and reason from ``DELAY_CLASSES``."""
    class_draw = uniform(seed, "class", "row_key")
    upper_bounds = accumulate(spec.weight for spec in DELAY_CLASSES[:-1])
    delay_and_reason = coalesce(
        *(
            when(class_draw < bound, _sample_delay_and_reason(spec, seed))
            for spec, bound in zip(DELAY_CLASSES, upper_bounds)
        ),
        _sample_delay_and_reason(DELAY_CLASSES[-1], seed),
    )
    return (
        build_planned_events(arrivals, service_date)
        .select("*", inline(array(delay_and_reason)))
        .withColumn(
            "actual_sec", shift_seconds(service_seconds("planned_arrival"), "delay_min")
        )
        .withColumn("actual_arrival", format_service_time("actual_sec"))
        .select(*EVENT_COLUMNS)
    )


def _sample_delay_and_reason(spec: DelayClass, seed: int) -> Column:
    draw = uniform(seed, "delay", "row_key")
    if spec.bell_shaped:
        normal = standard_normal(draw, uniform(seed, "angle", "row_key"))
        delay = whole_minutes(clip(normal, spec.least_min, spec.most_min))
    else:
        delay = uniform_integer(draw, spec.least_min, spec.most_min)
    reason = uniform_choice(uniform(seed, "reason", "row_key"), spec.reasons)
    return struct(delay.alias("delay_min"), reason.alias("reason"))

"""Passenger delay analysis: replay planned journeys against each day's actual arrival times.

A passenger group always boards its first planned vehicle, regardless of delay. Each later leg requires a minimum
transfer time. If the planned vehicle has left by then, the group takes the direct trip that reaches the end of that leg
earliest, with no limit on waiting time. If there is no such trip on that service date, the group is stranded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from timepoint.analysis.realized import RealizedTimetable, compute_actual_seconds
from timepoint.functions.numbers import sum_or_zero
from timepoint.functions.service_time import DAY, MINUTE, service_seconds
from timepoint.functions.text import route_label
from timepoint.operators.groups import apply_per_group
from timepoint.operators.reshape import with_membership_flag, union_tables
from timepoint.sources.scratch import materialize
from timepoint.workers import run_concurrently

PLANNED = "planned"
MISSED = "missed"
STRANDED = "stranded"
DEFAULT_TRANSFER_SEC = 120

# Takes rides that include ``route_id`` and may adjust their ``board_delay_min`` and ``alight_delay_min``.
DelayTransform = Callable[[DataFrame], DataFrame]

_LEG_ENDPOINTS = ("board", "alight")
_ORIGIN_DESTINATION_KEY = ["service_date", "board_stop_id", "alight_stop_id"]


def replay_journeys(
    ridership: DataFrame, transfers: DataFrame, realized: RealizedTimetable
) -> DataFrame:
    """Return one row per leg reached, with its ``outcome``, ``ready_sec``, and the trip and times of the ride taken.

    Journeys are excluded if they have no passengers, or if any leg does not match two calls in ``realized`` in travel
    order.
    """
    return replay_scenarios(
        ridership, transfers, realized, {"now": _keep_reported_delays}
    )["now"]


def replay_scenarios(
    ridership: DataFrame,
    transfers: DataFrame,
    realized: RealizedTimetable,
    scenarios: Mapping[str, DelayTransform],
) -> dict[str, DataFrame]:
    """Return the :func:`replay_journeys` result for each delay scenario, sharing timetable lookups across scenarios."""
    spark = ridership.sparkSession
    planned_legs = _build_planned_legs(ridership, transfers, realized)
    legs = run_concurrently(
        spark,
        {
            name: partial(_mark_missed_transfers, _with_ride(transform(planned_legs)))
            for name, transform in scenarios.items()
        },
    )
    rides = _find_candidate_rides(
        union_tables(legs.values())
        .filter(col("off_plan") > 0)
        .select(*_ORIGIN_DESTINATION_KEY)
        .distinct(),
        realized,
    )
    return run_concurrently(
        spark,
        {
            name: partial(
                _replay_remaining_legs, legs[name], _with_ride(transform(rides))
            )
            for name, transform in scenarios.items()
        },
    )


def stop_crowding(replayed_legs: DataFrame) -> DataFrame:
    """Compute boardings, wait time and peak waiting count per stop and date from :func:`replay_journeys` output."""
    boardings = replayed_legs.filter(col("outcome") != STRANDED).withColumnRenamed(
        "board_stop_id", "stop_id"
    )
    return apply_per_group(boardings, "stop_id", _aggregate_crowding)


def _aggregate_crowding(boardings: DataFrame) -> DataFrame:
    group_keys = ["stop_id", "service_date"]
    passengers = col("passengers").cast("long")
    wait_sec = greatest(col("board_sec") - col("ready_sec"), lit(0))
    is_wait_start = col("boards") == 0
    per_second = (
        boardings.select(
            "*",
            posexplode(array("ready_sec", col("ready_sec") + wait_sec)).alias(
                "boards", "second"
            ),
        )
        .groupBy(*group_keys, "second")
        .agg(
            F.sum(when(is_wait_start, passengers)).alias("n_boarding"),
            F.sum(when(is_wait_start & (col("leg_no") > 1), passengers)).alias(
                "n_changing"
            ),
            F.sum(when(is_wait_start, passengers * (wait_sec / MINUTE))).alias(
                "wait_min"
            ),
            F.sum(when(is_wait_start, passengers).otherwise(-passengers)).alias(
                "growth"
            ),
        )
    )
    peak = F.max(struct("waiting", (-col("second")).alias("earliness")))
    return (
        per_second.withColumn(
            "waiting",
            F.sum("growth").over(Window.partitionBy(*group_keys).orderBy("second")),
        )
        .groupBy(*group_keys)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("n_boarding", "n_changing", "wait_min")
            ),
            peak["waiting"].alias("peak_waiting"),
            when(peak["waiting"] > 0, -peak["earliness"]).alias("peak_sec"),
        )
    )


def compute_passenger_impact(
    ridership: DataFrame,
    transfers: DataFrame,
    realized: RealizedTimetable,
    routes: DataFrame,
    improved_routes: DataFrame,
    reduction_factor: float = 0.5,
) -> DataFrame:
    """Compute passenger minutes lost at the destination, for the baseline and a delay reduction scenario.

    The scenario reduces positive delays on ``improved_routes`` by ``reduction_factor``. Journeys are attributed to
    their first route, and early arrivals count as zero. Stranded passengers are assumed to finish the next day and lose
    a day; those minutes are also reported separately. Savings can be negative when a baseline transfer only succeeded
    because the connecting vehicle was late.
    """
    improved_routes = materialize(improved_routes.select("route_id"))

    def reduce_delay(delay: Column) -> Column:
        return delay * when(
            col("is_improved") & (delay > 0), 1.0 - reduction_factor
        ).otherwise(1.0)

    def apply_delay_reduction(rides: DataFrame) -> DataFrame:
        reduced_delays = {
            f"{end}_delay_min": reduce_delay(col(f"{end}_delay_min"))
            for end in _LEG_ENDPOINTS
        }
        return (
            with_membership_flag(rides, improved_routes, "is_improved")
            .withColumns(reduced_delays)
            .drop("is_improved")
        )

    replayed = replay_scenarios(
        ridership,
        transfers,
        realized,
        {"now": _keep_reported_delays, "scenario": apply_delay_reduction},
    )
    journeys = union_tables(
        _compute_lost_minutes(legs).withColumn("case", lit(name))
        for name, legs in replayed.items()
    )

    def weighted_sum(scenario: str, per_passenger: Column) -> Column:
        return sum_or_zero(
            when(col("case") == scenario, col("passengers") * per_passenger)
        )

    lost_min = col("lost_min")
    stranded_flag = col("is_stranded").cast("int")
    agg_exprs = {
        "n_passengers": weighted_sum("now", lit(1)),
        "n_changing": weighted_sum("now", (col("n_legs") > 1).cast("int")),
        "n_missing_change": weighted_sum("now", col("misses_change").cast("int")),
        "n_stranded": weighted_sum("now", stranded_flag),
        "lost_passenger_min": weighted_sum("now", lost_min),
        "stranded_passenger_min": weighted_sum("now", lost_min * stranded_flag),
        "scenario_lost_passenger_min": weighted_sum("scenario", lost_min),
        "scenario_stranded_passenger_min": weighted_sum(
            "scenario", lost_min * stranded_flag
        ),
        "saved_passenger_min": weighted_sum("now", lost_min)
        - weighted_sum("scenario", lost_min),
    }
    per_route = journeys.groupBy("route_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    enriched = with_membership_flag(per_route, improved_routes, "is_improved").join(
        routes, "route_id", "left"
    )
    return enriched.select("route_id", route_label(), "is_improved", *agg_exprs)


def _compute_lost_minutes(replayed_legs: DataFrame) -> DataFrame:
    is_stranded = col("outcome") == STRANDED
    late_sec = when(
        is_stranded, greatest(lit(DAY), col("ready_sec") - col("board_planned_sec"))
    ).when(
        col("leg_no") == col("n_legs"),
        greatest(lit(0), col("arrival_sec") - col("alight_planned_sec")),
    )
    return replayed_legs.groupBy("journey_id", "passengers", "n_legs").agg(
        F.max(when(col("leg_no") == 1, col("route_id"))).alias("route_id"),
        (F.max(late_sec) / MINUTE).alias("lost_min"),
        bool_or(col("outcome") != PLANNED).alias("misses_change"),
        bool_or(is_stranded).alias("is_stranded"),
    )


def _keep_reported_delays(rides: DataFrame) -> DataFrame:
    return rides


def _with_ride(df: DataFrame) -> DataFrame:
    """Replace the trip ID and delay columns with a ``ride`` struct that sorts by earliest actual arrival."""
    board_sec, arrival_sec = (
        compute_actual_seconds(col(f"{end}_delay_min"), f"{end}_planned_sec")
        for end in _LEG_ENDPOINTS
    )
    ride = struct(
        arrival_sec.alias("arrival_sec"), board_sec.alias("board_sec"), "trip_id"
    )
    return df.withColumn("ride", ride).drop(
        "trip_id", *(f"{end}_delay_min" for end in _LEG_ENDPOINTS)
    )


def _is_forward_ride() -> Column:
    return col("board_stop_sequence") < col("alight_stop_sequence")


def _build_planned_legs(
    ridership: DataFrame, transfers: DataFrame, realized: RealizedTimetable
) -> DataFrame:
    """Explode valid journeys into legs, each with its boarding and alighting delays and inbound transfer time."""
    legs = (
        ridership.filter(col("passengers") > 0)
        .select("*", posexplode("legs").alias("place", "leg"))
        .select(
            *(
                "journey_id",
                "service_date",
                "passengers",
                "leg.trip_id",
                "leg.board_stop_id",
                "leg.alight_stop_id",
            ),
            *(
                service_seconds(col(f"leg.{end}_time")).alias(f"{end}_planned_sec")
                for end in _LEG_ENDPOINTS
            ),
            (col("place") + 1).alias("leg_no"),
            size("legs").alias("n_legs"),
            get("legs", col("place") - 1)["alight_stop_id"].alias("from_stop_id"),
        )
    )
    matched_legs = materialize(
        realized.with_calls(legs, _LEG_ENDPOINTS)
        .filter(_is_forward_ride())
        .withColumn("n_matched", count("*").over(Window.partitionBy("journey_id")))
        .filter(col("n_matched") == col("n_legs"))
        .drop("n_matched", *(f"{end}_stop_sequence" for end in _LEG_ENDPOINTS))
    )
    transfer_times = materialize(
        transfers.filter(col("min_transfer_time") >= 0)
        .groupBy("from_stop_id", col("to_stop_id").alias("board_stop_id"))
        .agg(F.max("min_transfer_time").alias("change_sec"))
    )
    transfer_legs = matched_legs.filter(col("leg_no") > 1).join(
        transfer_times, ["from_stop_id", "board_stop_id"], "left"
    )
    filled_transfer_legs = materialize(
        transfer_legs.fillna(DEFAULT_TRANSFER_SEC, "change_sec")
    )
    return union_tables(
        [matched_legs.filter(col("leg_no") == 1), filled_transfer_legs],
        fill_missing=True,
    ).drop("from_stop_id")


def _mark_missed_transfers(legs: DataFrame) -> DataFrame:
    """Add ``ready_sec``, assuming all earlier legs were taken as planned, and ``off_plan`` to each leg.

    ``off_plan`` numbers the legs from the first missed transfer onward. It is 0 for legs known to be taken as planned.
    """
    journey_window = Window.partitionBy("journey_id").orderBy("leg_no")
    is_transfer = col("leg_no") > 1
    transfer_ready_sec = lag("ride.arrival_sec").over(journey_window) + col(
        "change_sec"
    )
    connecting_legs = materialize(
        legs.filter(col("n_legs") > 1)
        .withColumn(
            "ready_sec",
            when(is_transfer, transfer_ready_sec).otherwise(col("board_planned_sec")),
        )
        .withColumn(
            "has_missed",
            bool_or(is_transfer & (col("ride.board_sec") < col("ready_sec"))).over(
                journey_window
            ),
        )
        .withColumn("off_plan", count_if("has_missed").over(journey_window))
        .drop("has_missed")
    )
    single_leg_columns = {"ready_sec": col("board_planned_sec"), "off_plan": lit(0)}
    return (
        legs.filter(col("n_legs") == 1)
        .withColumns(single_leg_columns)
        .unionByName(connecting_legs)
    )


def _find_candidate_rides(
    stop_pairs: DataFrame, realized: RealizedTimetable
) -> DataFrame:
    """Find all direct trips for the given dates and origin-destination pairs, with their times and delays.

    Trips are looked up from the lower-traffic stop of each pair, so a hub's calls do not fan out to every destination.
    """
    stop_traffic = materialize(realized.served_stops().groupBy("stop_id").count())
    for end in _LEG_ENDPOINTS:
        stop_pairs = stop_pairs.join(
            stop_traffic.toDF(f"{end}_stop_id", f"{end}_traffic"), f"{end}_stop_id"
        )
    use_board_stop = col("board_traffic") <= col("alight_traffic")
    lookup_stop_id = when(use_board_stop, col("board_stop_id")).otherwise(
        col("alight_stop_id")
    )
    trips = realized.with_trips_at(materialize(stop_pairs), lookup_stop_id).select(
        *_ORIGIN_DESTINATION_KEY, "trip_id"
    )
    rides = realized.with_calls(trips, _LEG_ENDPOINTS).filter(_is_forward_ride())
    return materialize(rides.drop(*(f"{end}_stop_sequence" for end in _LEG_ENDPOINTS)))


def _replay_remaining_legs(legs: DataFrame, rides: DataFrame) -> DataFrame:
    """Complete the journeys from :func:`_mark_missed_transfers`, advancing off-plan journeys one leg per iteration."""
    best_rides = materialize(
        rides.filter(col("ride.board_sec") <= col("ride.arrival_sec"))
        .groupBy(*_ORIGIN_DESTINATION_KEY, col("ride.board_sec").alias("second"))
        .agg(F.min("ride").alias("best"))
    )
    step_results = [
        legs.filter(col("off_plan") == 0).withColumn("outcome", lit(PLANNED))
    ]
    for step in range(1, (legs.agg(F.max("off_plan")).first()[0] or 0) + 1):
        pending_legs = legs.filter(col("off_plan") == step)
        if step > 1:
            reached_legs = pending_legs.join(
                step_results[-1].select("journey_id", "ride.arrival_sec").dropna(),
                "journey_id",
            )
            pending_legs = reached_legs.withColumn(
                "ready_sec", col("arrival_sec") + col("change_sec")
            ).drop("arrival_sec")
        step_results.append(
            materialize(_assign_rides(materialize(pending_legs), best_rides))
        )
    return (
        union_tables(step_results)
        .select("*", "ride.*")
        .drop("ride", "change_sec", "off_plan")
    )


def _assign_rides(pending_legs: DataFrame, rides: DataFrame) -> DataFrame:
    """Assign each leg its planned ride or, if missed, the earliest-arriving ride departing at or after ``ready_sec``.

    Uses a running minimum per stop pair in descending time order. Lookups with the same ready time are deduplicated.
    """
    can_board_planned = col("ride.board_sec") >= col("ready_sec")
    lookup_keys = (
        pending_legs.filter(~can_board_planned)
        .select(*_ORIGIN_DESTINATION_KEY, "ready_sec", col("ready_sec").alias("second"))
        .distinct()
    )
    reverse_time_window = Window.partitionBy(*_ORIGIN_DESTINATION_KEY).orderBy(
        desc("second")
    )
    fallback_rides = (
        union_tables(
            [lookup_keys, rides.join(lookup_keys, _ORIGIN_DESTINATION_KEY, "semi")],
            fill_missing=True,
        )
        .select(
            *_ORIGIN_DESTINATION_KEY,
            "ready_sec",
            F.min("best").over(reverse_time_window).alias("best"),
        )
        .dropna()
    )
    outcome = (
        when(can_board_planned, PLANNED)
        .when(isnotnull("best"), MISSED)
        .otherwise(STRANDED)
    )
    result_columns = {
        "outcome": outcome,
        "ride": when(can_board_planned, col("ride")).otherwise(col("best")),
    }
    return (
        pending_legs.join(
            materialize(fallback_rides), [*_ORIGIN_DESTINATION_KEY, "ready_sec"], "left"
        )
        .withColumns(result_columns)
        .drop("best")
    )

"""Build the realized timetable (schedule plus observed delays) and derive wait and running time metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from timepoint.analysis.calendar import filter_reported_days
from timepoint.analysis.propagation import CALL_KEY, RUN_KEY, calls
from timepoint.analysis.stop_graph import get_trip_stops
from timepoint.functions.service_time import HOUR, MINUTE, with_valid_seconds
from timepoint.operators.groups import (
    find_skewed_keys,
    apply_per_group,
    apply_with_skew_split,
)
from timepoint.operators.quantiles import observed_quantile, quantile, value_counts
from timepoint.operators.reshape import drop_nulls
from timepoint.operators.sequences import forward_fill, pair_with_previous
from timepoint.sources.scratch import materialize

REPORTED = "reported"
CARRIED = "carried"
ASSUMED = "assumed"
CALLS_PER_CHUNK = 4096

_CALL_SORT_COLUMNS = ["stop_sequence", "planned_sec", "stop_id"]


@dataclass(frozen=True)
class RealizedTimetable:
    """All scheduled calls on dates with events, stored without duplicating the timetable for each date.

    ``months`` has one row per trip, chunk of calls (``stretch``) and ``month``. Each row holds the calls as arrays,
    their service ``dates`` and the ``observed`` delays by date. Only ``long_trips`` have more than one chunk.
    """

    months: DataFrame
    long_trips: DataFrame

    @classmethod
    def of(
        cls,
        stop_times: DataFrame,
        trips: DataFrame,
        service_days: DataFrame,
        delays: DataFrame,
        stretch_calls: int = CALLS_PER_CHUNK,
    ) -> RealizedTimetable:
        """Join delay events to the timetable. Long trips are chunked so a skewed trip id cannot overload one task."""
        timed_calls = with_valid_seconds(
            get_trip_stops(stop_times), "arrival_time", "planned_sec"
        )
        timed_calls = materialize(timed_calls.select("trip_id", *_CALL_SORT_COLUMNS))
        long_trips = find_skewed_keys(timed_calls, "trip_id", stretch_calls)
        chunks = materialize(
            _build_trip_chunks(timed_calls, trips, long_trips, stretch_calls)
        )
        dates = sort_array(collect_list("service_date")).alias("dates")
        service_dates = materialize(
            filter_reported_days(service_days, delays)
            .groupBy("service_id", _service_month())
            .agg(dates)
        )
        observed = _collect_observed_delays(chunks, delays, long_trips)
        months = chunks.join(service_dates, "service_id").join(
            observed, ["trip_id", "stretch", "month"], "left"
        )
        return cls(materialize(months.drop("service_id")), long_trips)

    def calls(self) -> DataFrame:
        """Explode to one row per date and call, as in :func:`build_realized_calls`. Requires no shuffle."""
        runs = self.months.withColumn("service_date", explode("dates")).withColumn(
            "run", _lookup_observed_run()
        )
        latest_delay = get("run.delays", col("call_no"))
        is_reported = array_contains("run.reported", col("call_no"))
        return _explode_calls(runs).select(
            *CALL_KEY,
            "route_id",
            "stop_sequence",
            zeroifnull(latest_delay).alias("delay_min"),
            when(is_reported, REPORTED)
            .when(latest_delay.isNotNull(), CARRIED)
            .otherwise(ASSUMED)
            .alias("source"),
            compute_actual_seconds(zeroifnull(latest_delay)).alias("real_sec"),
            "direction_id",
            "stretch",
        )

    def served_stops(self) -> DataFrame:
        """Return the distinct ``month``, ``trip_id`` and ``stop_id`` combinations in service."""
        served = self.months.select(
            "month", "trip_id", explode(array_distinct("stop_ids")).alias("stop_id")
        )
        return apply_with_skew_split(
            served,
            self.long_trips,
            lambda regular: regular,
            lambda skewed: skewed.distinct(),
        )

    def with_trips_at(self, df: DataFrame, stop: Column) -> DataFrame:
        """Join each row to every ``trip_id`` that calls at its ``stop`` in the month of its service date."""
        join_keys = ["month", "stop_id"]
        return (
            df.select("*", _service_month(), stop.alias("stop_id"))
            .join(self.served_stops(), join_keys)
            .drop(*join_keys)
        )

    def with_calls(self, df: DataFrame, prefixes: Sequence[str]) -> DataFrame:
        """Join rows keyed by run to the run's ``route_id`` and to its matching calls for each column prefix.

        Calls match on ``<prefix>_stop_id`` and, if present, ``<prefix>_planned_sec``. The result has both columns,
        plus ``<prefix>_stop_sequence`` and ``<prefix>_delay_min``. Only long trips are exploded before the shuffle.
        """
        call_cols = ("stop_id", "planned_sec", "stop_sequence", "delay_min")
        join_cols = {
            prefix: [name for name in call_cols if f"{prefix}_{name}" in df.columns]
            for prefix in prefixes
        }
        added_cols = {
            prefix: {
                f"{prefix}_{name}": col(name)
                for name in call_cols
                if name not in join_cols[prefix]
            }
            for prefix in prefixes
        }
        output_cols = [
            *df.columns,
            "route_id",
            *(name for prefix in prefixes for name in added_cols[prefix]),
        ]

        def matches_call(prefix: str) -> Column:
            return reduce(
                and_,
                (col(f"{prefix}_{name}") == col(name) for name in join_cols[prefix]),
            )

        def join_call_arrays(left: DataFrame) -> DataFrame:
            runs = left.select("*", _service_month()).join(
                self.months, ["trip_id", "month"]
            )
            runs = runs.filter(array_contains("dates", col("service_date"))).withColumn(
                "run", _lookup_observed_run()
            )
            for prefix in prefixes:
                exploded = _explode_calls(runs).withColumn(
                    "delay_min", zeroifnull(get("run.delays", col("call_no")))
                )
                runs = (
                    exploded.filter(matches_call(prefix))
                    .withColumns(added_cols[prefix])
                    .drop("call_no", *call_cols)
                )
            return runs.select(*output_cols)

        def join_exploded_calls(left: DataFrame) -> DataFrame:
            exploded = replace(
                self, months=self.months.join(self.long_trips, "trip_id", "semi")
            ).calls()
            for prefix in prefixes:
                prefixed_calls = exploded.select(
                    *RUN_KEY,
                    "route_id",
                    *(col(name).alias(f"{prefix}_{name}") for name in call_cols),
                )
                left = left.drop("route_id").join(
                    prefixed_calls,
                    [*RUN_KEY, *(f"{prefix}_{name}" for name in join_cols[prefix])],
                )
            return left.select(*output_cols)

        return apply_with_skew_split(
            df, self.long_trips, join_call_arrays, join_exploded_calls
        )

    def of_reporting_runs(self) -> RealizedTimetable:
        """Filter to runs with a delay report, starting each at the chunk that contains its first report."""
        months = drop_nulls(self.months, "observed")
        return replace(
            self,
            months=months.withColumn(
                "dates", array_intersect("dates", map_keys("observed"))
            ),
        )

    def of_reporting_routes(self) -> RealizedTimetable:
        """Filter each route to the dates on which it has a delay report, keeping all its runs on those dates."""
        join_keys = ["route_id", "month"]
        reporting = self.months.select(
            *join_keys, explode(map_keys("observed")).alias("date")
        )
        dates = materialize(
            reporting.groupBy(*join_keys).agg(collect_set("date").alias("reporting"))
        )
        months = self.months.join(dates, join_keys).withColumn(
            "dates", array_intersect("dates", "reporting")
        )
        return replace(self, months=months.drop("reporting"))


def build_realized_calls(
    stop_times: DataFrame,
    trips: DataFrame,
    service_days: DataFrame,
    delays: DataFrame,
    stretch_calls: int = CALLS_PER_CHUNK,
) -> DataFrame:
    """Return every scheduled call on dates with events, with its delay, delay ``source`` and ``real_sec``.

    Delays are forward-filled within each run, and calls before the first report are assumed to be on time.
    Runs are sorted one chunk (``stretch``) at a time, so a skewed trip id cannot overload one task.
    """
    return RealizedTimetable.of(
        stop_times, trips, service_days, delays, stretch_calls
    ).calls()


def compute_actual_seconds(
    delay_min: Column, planned_col: str = "planned_sec"
) -> Column:
    """Return the planned time plus the delay in seconds, without clipping or wrapping at midnight."""
    return col(planned_col) + F.round(delay_min.cast("double") * MINUTE).cast("long")


def compute_excess_waits(
    realized: DataFrame, max_headway_min: int = 15, min_span_min: int = 60
) -> DataFrame:
    """Compute the scheduled, actual and excess mean wait per route, assuming random passenger arrivals.

    That assumption only holds for frequent service, so only service periods (``spell``) at a stop that have no planned
    headway above ``max_headway_min``, last at least ``min_span_min`` and have a report are included. Calls are
    pre-aggregated per second, which bounds the window size without changing the headway sums.
    ``realized`` is scanned several times. It may omit a route on dates when that route has no report.
    """
    group_keys = ["service_date", "route_id", "direction_id", "stop_id"]
    planned_window = Window.partitionBy(*group_keys).orderBy("planned_sec")

    def compute_headway(time_col: str) -> Column:
        return (
            col(time_col)
            - lag(time_col).over(
                Window.partitionBy(*group_keys, "spell").orderBy(time_col)
            )
        ) / MINUTE

    def compute_mean_wait(kind: str) -> Column:
        return try_divide(F.sum(f"{kind}_squares"), 2 * F.sum(f"{kind}_span"))

    kinds = ("planned", "real")
    is_period_start = (
        col("planned_sec") - lag("planned_sec").over(planned_window)
        > max_headway_min * MINUTE
    )

    def aggregate_periods(route_calls: DataFrame) -> DataFrame:
        return (
            route_calls.groupBy(*group_keys, "planned_sec", "real_sec")
            .agg(
                count("*").alias("n_calls"), count_if("is_reported").alias("n_reported")
            )
            .withColumn("opens", is_period_start)
            .withColumn("spell", count_if("opens").over(planned_window))
            .withColumns(
                {f"{kind}_gap": compute_headway(f"{kind}_sec") for kind in kinds}
            )
            .groupBy(*group_keys, "spell")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_calls", "n_reported")),
                *(
                    F.sum(col(f"{kind}_gap") ** 2).alias(f"{kind}_squares")
                    for kind in kinds
                ),
                *(
                    ((F.max(f"{kind}_sec") - F.min(f"{kind}_sec")) / MINUTE).alias(
                        f"{kind}_span"
                    )
                    for kind in kinds
                ),
            )
        )

    call_times = realized.select(
        *group_keys,
        "planned_sec",
        "real_sec",
        (col("source") == REPORTED).alias("is_reported"),
    )
    periods = apply_per_group(call_times, "route_id", aggregate_periods)
    return (
        periods.filter((col("planned_span") >= min_span_min) & (col("n_reported") > 0))
        .groupBy("route_id")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            (F.sum("n_reported") / F.sum("n_calls")).alias("share_reported"),
            compute_mean_wait("planned").alias("scheduled_wait_min"),
            compute_mean_wait("real").alias("actual_wait_min"),
            (compute_mean_wait("real") - compute_mean_wait("planned")).alias(
                "excess_wait_min"
            ),
        )
    )


def running_time_advice(
    realized: DataFrame, target_quantile: float = 0.85, min_observations: int = 5
) -> DataFrame:
    """Recommend the ``target_quantile`` of observed running times per route, pair of consecutive stops and hour.

    An observation requires reports at both stops. Those with a negative planned running time are dropped, and
    negative observed running times are clipped to 0.
    ``realized`` is scanned several times. It may omit runs without a report.
    """
    return apply_per_group(
        realized,
        "route_id",
        lambda route_calls: _aggregate_running_times(
            route_calls, target_quantile, min_observations
        ),
    )


def _aggregate_running_times(
    route_calls: DataFrame, target_quantile: float, min_observations: int
) -> DataFrame:
    lag_cols = ["stop_id", "planned_sec", "real_sec", "source"]
    pairs = pair_with_previous(
        route_calls,
        [*RUN_KEY, "route_id"],
        _CALL_SORT_COLUMNS,
        col("stretch"),
        lag_cols,
    )
    planned, observed = (
        col(time_col) - col(f"previous.{time_col}")
        for time_col in ("planned_sec", "real_sec")
    )
    group_keys = ["route_id", "from_stop_id", "to_stop_id", "hour"]
    running_times = pairs.filter(
        (col("source") == REPORTED)
        & (col("previous.source") == REPORTED)
        & (planned >= 0)
    ).select(
        "route_id",
        col("previous.stop_id").alias("from_stop_id"),
        col("stop_id").alias("to_stop_id"),
        floor(col("previous.planned_sec") / HOUR).cast("int").alias("hour"),
        posexplode(array(planned, greatest(observed, lit(0)))).alias(
            "is_observed", "run_sec"
        ),
    )
    stats_by_kind = (
        value_counts(running_times, [*group_keys, "is_observed"], "run_sec")
        .groupBy(*group_keys, "is_observed")
        .agg(
            F.sum("n").alias("n"),
            quantile(0.5).alias("median"),
            observed_quantile(target_quantile).alias("covering"),
        )
    )
    is_observed = col("is_observed") == 1
    return (
        stats_by_kind.groupBy(*group_keys)
        .agg(
            F.max("n").alias("n_passes"),
            F.max(when(~is_observed, col("median"))).alias("planned_run_sec"),
            F.max(when(is_observed, col("median"))).alias("median_run_sec"),
            F.max(
                when(is_observed & (col("n") >= min_observations), col("covering"))
            ).alias("advised_run_sec"),
        )
        .withColumn("change_sec", col("advised_run_sec") - col("planned_run_sec"))
    )


def _service_month() -> Column:
    return trunc("service_date", "month").alias("month")


def _lookup_observed_run() -> Column:
    return try_element_at("observed", col("service_date"))


def _explode_calls(chunks: DataFrame) -> DataFrame:
    """Explode each chunk to one row per call, with a zero-based ``call_no``."""
    exploded = chunks.select(
        "*", posexplode("planned_secs").alias("call_no", "planned_sec")
    )
    return exploded.withColumns(
        {name: get(f"{name}s", col("call_no")) for name in ("stop_id", "stop_sequence")}
    )


def _build_trip_chunks(
    timed_calls: DataFrame, trips: DataFrame, long_trips: DataFrame, stretch_calls: int
) -> DataFrame:
    """Return one row per known trip and chunk (``stretch``), with an array per call attribute in stop order."""

    def deduplicate_calls(df: DataFrame) -> DataFrame:
        return df.groupBy("trip_id", "stop_id", "planned_sec").agg(
            F.min("stop_sequence").alias("stop_sequence")
        )

    def collect_call_arrays(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("trip_id", "stretch")
            .agg(sort_array(collect_list(struct(*_CALL_SORT_COLUMNS))).alias("calls"))
            .select(
                "trip_id",
                "stretch",
                *(
                    col(f"calls.{name}").alias(f"{name}s")
                    for name in _CALL_SORT_COLUMNS
                ),
            )
            .join(
                trips.select("trip_id", "route_id", "direction_id", "service_id"),
                "trip_id",
            )
        )

    def build_single_chunk(df: DataFrame) -> DataFrame:
        return collect_call_arrays(
            deduplicate_calls(df.repartition("trip_id")).withColumn(
                "stretch", lit(0).cast("long")
            )
        )

    def split_into_chunks(df: DataFrame) -> DataFrame:
        df = materialize(
            deduplicate_calls(df).withColumn("hour", floor(col("planned_sec") / HOUR))
        )
        position_keys = ["trip_id", "stop_sequence", "hour"]
        cumulative_count = F.sum("count").over(
            Window.partitionBy("trip_id").orderBy("stop_sequence", "hour")
        )
        chunk_ids = (
            df.groupBy(*position_keys)
            .count()
            .select(
                *position_keys, floor(cumulative_count / stretch_calls).alias("stretch")
            )
        )
        return collect_call_arrays(df.join(materialize(chunk_ids), position_keys))

    return apply_with_skew_split(
        timed_calls, long_trips, build_single_chunk, split_into_chunks
    )


def _collect_observed_delays(
    chunks: DataFrame, delays: DataFrame, long_trips: DataFrame
) -> DataFrame:
    """Build a map from date to call ``delays`` and ``reported`` call indices for each trip, chunk and month."""
    skewed_trips = find_skewed_keys(delays, "trip_id").unionByName(long_trips)
    chunks = chunks.withColumn("n_calls", size("stop_ids"))
    chunk_keys = [*RUN_KEY, "stretch", "n_calls"]
    reports = col("reports")
    sorted_reports = sort_array(collect_set(struct("call_no", "delay_min"))).alias(
        "reports"
    )

    def join_by_trip(events: DataFrame) -> DataFrame:
        reported = calls(events.repartition("trip_id")).withColumnsRenamed(
            {"stop_id": "at", "planned_sec": "due"}
        )
        matched = _explode_calls(reported.join(chunks, "trip_id")).filter(
            "planned_sec = due AND stop_id = at"
        )
        return aggregate_by_month(
            matched.groupBy(*chunk_keys).agg(sorted_reports), lit(None)
        )

    def join_by_call(events: DataFrame) -> DataFrame:
        skewed_chunks = chunks.join(skewed_trips, "trip_id", "semi")
        matched = calls(events).join(
            _explode_calls(skewed_chunks), ["trip_id", "stop_id", "planned_sec"]
        )
        chunk_reports = materialize(matched.groupBy(*chunk_keys).agg(sorted_reports))
        runs = (
            chunk_reports.select(*RUN_KEY)
            .distinct()
            .join(
                skewed_chunks.select("trip_id", "stretch", "n_calls").distinct(),
                "trip_id",
            )
        )
        last_delay = try_element_at(reports, lit(-1))["delay_min"]
        previous_chunk_delay = lag(last_delay).over(
            Window.partitionBy(*RUN_KEY).orderBy("stretch")
        )
        run_chunks = materialize(
            runs.join(chunk_reports, chunk_keys, "left").withColumn(
                "handed_on", previous_chunk_delay
            )
        )
        return aggregate_by_month(
            forward_fill(
                run_chunks, RUN_KEY, ["stretch"], "stretch", "handed_on", "opening"
            ),
            col("opening"),
        )

    def get_call_index(report_index: Column | int) -> Column:
        return coalesce(get(reports, report_index)["call_no"], "n_calls")

    def aggregate_by_month(run_chunks: DataFrame, initial_delay: Column) -> DataFrame:
        forward_filled = transform(
            reports,
            lambda report, i: array_repeat(
                report.delay_min, get_call_index(i + 1) - report.call_no
            ),
        )
        call_delays = concat(
            array_repeat(initial_delay, get_call_index(0)),
            coalesce(flatten(forward_filled), array()),
        )
        run = struct(call_delays.alias("delays"), reports["call_no"].alias("reported"))
        runs_by_date = map_from_entries(collect_list(struct("service_date", run)))
        return run_chunks.groupBy("trip_id", "stretch", _service_month()).agg(
            runs_by_date.alias("observed")
        )

    return apply_with_skew_split(delays, skewed_trips, join_by_trip, join_by_call)

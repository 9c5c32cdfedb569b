"""What-if scenarios that estimate the delay reduction from improving routes or stops."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from timepoint.analysis.schedule import ROUTE_NAME_COLUMNS
from timepoint.analysis.scoring import get_top_routes, get_top_stops
from timepoint.functions.measures import delay_impact
from timepoint.functions.numbers import ratio_or_zero, sum_or_zero
from timepoint.functions.text import blank_as_null
from timepoint.operators.reshape import drop_nulls, with_membership_flag
from timepoint.sources import schemas
from timepoint.sources.frames import create_literal_df
from timepoint.sources.scratch import materialize

BASELINE = "baseline_total_delay_min"
SCENARIO = "scenario_total_delay_min"
SUMMARY_METRICS = (BASELINE, SCENARIO, "reduction_delay_min", "reduction_pct")

_PLAN_SCHEMA = schemas.schema(
    step_no=schemas.INT,
    kind=schemas.TEXT,
    entity_id=schemas.TEXT,
    added_minutes=schemas.LONG,
    covered_share=schemas.DOUBLE,
)


@dataclass(frozen=True)
class Improvement:
    """Scenario parameters: reduce the delay of the ``top_n`` routes or stops by the fraction ``factor``."""

    top_n: int = 10
    factor: float = 0.5

    def __post_init__(self) -> None:
        if self.top_n < 0 or not 0 <= self.factor <= 1:
            raise ValueError(
                f"top_n must not be negative and factor must lie in [0, 1], but got {self}"
            )


def improve_routes(
    route_delays: DataFrame,
    priority: DataFrame,
    improvement: Improvement = Improvement(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the baseline and scenario delay for each route with events.

    The ranking covers all scheduled routes, so a busy route without events can take one of the ``top_n`` slots.
    """
    top_routes = get_top_routes(priority, improvement.top_n, scope).select(
        *scope, "route_id"
    )
    cleaned_delays = route_delays.withColumns(
        {name: blank_as_null(name) for name in ROUTE_NAME_COLUMNS}
    )
    return _apply_improvement(
        cleaned_delays, top_routes, "n_events", improvement.factor
    )


def improve_stops(
    stop_delays: DataFrame,
    hotspots: DataFrame,
    improvement: Improvement = Improvement(),
) -> DataFrame:
    """Return the delay for each stop with events, before and after improving the top hotspots."""
    top_stops = get_top_stops(hotspots, improvement.top_n).select("stop_id")
    return _apply_improvement(
        drop_nulls(stop_delays, "stop_id"),
        top_stops,
        "n_delay_events",
        improvement.factor,
    )


def _apply_improvement(
    delays: DataFrame, selected_keys: DataFrame, count_col: str, factor: float
) -> DataFrame:
    baseline_avg = col("avg_delay_min")
    scenario_avg = when(
        col("is_improved") & (baseline_avg > 0), baseline_avg * (1 - factor)
    ).otherwise(baseline_avg)
    return with_membership_flag(
        delays.withColumn(BASELINE, delay_impact(baseline_avg, count_col)),
        selected_keys,
        "is_improved",
    ).withColumns(
        {
            "scenario_avg_delay_min": scenario_avg,
            SCENARIO: delay_impact(scenario_avg, count_col),
        }
    )


def totals(scenario_delays: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the four summary metrics as columns. Despite its name, ``reduction_pct`` is a fraction (0.5 = 50%)."""
    return (
        scenario_delays.groupBy(*scope)
        .agg(
            sum_or_zero(BASELINE).alias(BASELINE), sum_or_zero(SCENARIO).alias(SCENARIO)
        )
        .withColumn("reduction_delay_min", col(BASELINE) - col(SCENARIO))
        .withColumn("reduction_pct", ratio_or_zero("reduction_delay_min", BASELINE))
    )


def compute_group_totals(scenario_delays: DataFrame) -> DataFrame:
    """Sum the baseline and scenario delay separately for improved and unimproved routes."""
    return scenario_delays.groupBy("is_improved").agg(
        count("*").alias("n_routes"),
        sum_or_zero(BASELINE).alias(BASELINE),
        sum_or_zero(SCENARIO).alias(SCENARIO),
    )


def run_parameter_sweep(
    route_delays: DataFrame,
    priority: DataFrame,
    route_counts: Sequence[int] = (5, 10, 15, 50, 100, 500),
    percentages: Sequence[int] = (10, 25, 50, 75, 100),
) -> DataFrame:
    """Compute the delay reduction for each route count and improvement percentage, ranking and aggregating once."""
    ranks = get_top_routes(priority, max(route_counts)).select("route_id", "rank_no")
    impact = col("impact_score")
    top_n_impacts = [
        struct(
            lit(n).alias("top_n"),
            sum_or_zero(when(col("rank_no") <= n, impact)).alias("reachable"),
        )
        for n in route_counts
    ]
    reduction = col("reachable") * (col("improvement_pct") / 100)
    return (
        route_delays.join(ranks, "route_id", "left")
        .agg(
            sum_or_zero(impact).alias(BASELINE), array(*top_n_impacts).alias("options")
        )
        .select(BASELINE, inline("options"))
        .withColumn("improvement_pct", explode(lit(list(percentages))))
        .select(
            "top_n",
            "improvement_pct",
            BASELINE,
            reduction.alias("reduction_delay_min"),
            ratio_or_zero(reduction, BASELINE).alias("reduction_pct"),
        )
    )


def build_greedy_improvement_plan(delays: DataFrame, max_steps: int = 10) -> DataFrame:
    """Alternately select the route or stop with the most delay minutes not covered by earlier selections.

    This is the greedy algorithm for maximum coverage. Positive delays are aggregated once per route and stop;
    each step then scans that small table and collects a single row to the driver.
    """
    delay_totals = (
        delays.filter(col("delay_min") > 0)
        .groupBy("route_id", "stop_id")
        .agg(F.sum("delay_min").alias("minutes"))
    )
    uncovered = materialize(delay_totals)
    [total_minutes] = uncovered.agg(F.sum("minutes")).first()
    plan, covered_minutes = [], 0
    for step_no, kind in enumerate(
        islice(cycle(("route", "stop")), max_steps), start=1
    ):
        key = f"{kind}_id"
        gains = (
            drop_nulls(uncovered, key)
            .groupBy(key)
            .agg(F.sum("minutes").alias("minutes"))
        )
        best = gains.orderBy(desc("minutes"), key).first()
        if best is None:
            break
        covered_minutes += best.minutes
        plan.append(
            (step_no, kind, best[key], best.minutes, covered_minutes / total_minutes)
        )
        uncovered = uncovered.filter(~col(key).eqNullSafe(best[key]))
    return create_literal_df(delays.sparkSession, plan, _PLAN_SCHEMA)

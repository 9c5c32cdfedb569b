"""Windows over rows in time order, for groups that may be too large for one task. Groups are cut into periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)


def pair_with_previous(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    period: Column,
    carry: Sequence[str],
) -> DataFrame:
    """Every row but the first of its group, with the ``carry`` columns of the row before it as ``previous``.

    This is ``lag``. ``period`` must rise with ``order``, like a time rounded down. Rows are paired inside their
    period; only each period's first and last row go on to a window over the whole group, which links the periods.
    """
    carried = struct(*carry)
    cut, period_key = _partition_by_period(rows, within, period)
    in_period = Window.partitionBy(*period_key).orderBy(*order)
    marked = cut.withColumns(
        {
            "previous": lag(carried).over(in_period),
            "_has_next": lead(lit(True), 1, False).over(in_period),
        }
    )
    opens_period = col("previous").isNull()
    inside = marked.filter(~opens_period).select(*rows.columns, "previous")
    across = (
        marked.filter(opens_period | ~col("_has_next"))
        .select(*rows.columns, opens_period.alias("_opens_period"))
        .withColumn(
            "previous", lag(carried).over(Window.partitionBy(*within).orderBy(*order))
        )
        .filter(col("_opens_period") & col("previous").isNotNull())
        .drop("_opens_period")
    )
    return inside.unionByName(across)


def forward_fill(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[str],
    period: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add as ``name`` the last non-null ``value`` up to each row of its non-null group. ``rows`` is read twice.

    The column ``period`` must rise with ``order``. Only each period's last value is handed on to the later periods.
    """
    key = [*within, period]
    closing = max_by(value, when(isnotnull(value), struct(*order))).alias(value)
    earlier = (
        Window.partitionBy(*within)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited = (
        rows.groupBy(*key)
        .agg(closing)
        .select(*key, last(value, True).over(earlier).alias("_inherited"))
    )
    so_far = (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = coalesce(last(value, True).over(so_far), "_inherited").alias(name)
    return rows.join(inherited.dropna(), key, "left").select(*rows.columns, latest)


def overlapping_periods(
    rows: DataFrame, within: Sequence[str], time: str, length: int, look_ahead: int
) -> tuple[DataFrame, WindowSpec]:
    """Rows and a window in which each row finds all rows of its group that are at most ``look_ahead`` later.

    The window covers one period of the given ``length``. A row is repeated in the earlier periods from which it can
    be reached; ``is_repeat`` marks those copies, which the caller drops once it has looked ahead.
    """
    own_period = floor(col(time) / length)
    periods = sequence(floor((col(time) - look_ahead) / length), own_period)
    cut, period_key = _partition_by_period(rows, within, explode(periods))
    marked = cut.repartition(*period_key).withColumn(
        "is_repeat", col("_period") != own_period
    )
    return marked, Window.partitionBy(*period_key)


def _partition_by_period(
    rows: DataFrame, within: Sequence[str], period: Column
) -> tuple[DataFrame, list[str]]:
    # A sort first compares a prefix of its leading column. A hash in that place settles most comparisons at once.
    cut = rows.withColumn("_period", period).withColumn(
        "_period_hash", xxhash64(*within, "_period")
    )
    return cut, ["_period_hash", *within, "_period"]

"""Add table-level or group-level aggregates to each row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, try_divide, xxhash64

from timepoint.functions import ColumnOrName
from timepoint.sources.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_NUM_SALTS = 4096


def with_totals(
    df: DataFrame, aggregates: Mapping[str, AggregateSpec], within: Sequence[str] = ()
) -> DataFrame:
    """Add aggregates of the whole table, or of each ``within`` group, to every row. Group keys must be non-null.

    A plain window would move the whole table or group into one task. Instead, table aggregates use a scalar subquery,
    and groups are salted: partial aggregates are computed per salt, merged over the few resulting rows per group,
    and joined back on the group keys and salt. ``df`` is read twice.
    """
    agg_exprs = [
        agg_func(column).alias(name) for name, (agg_func, column) in aggregates.items()
    ]
    if not within:
        return df.withColumn("_totals", df.agg(struct(*agg_exprs)).scalar()).select(
            *df.columns, "_totals.*"
        )
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(_NUM_SALTS)))
    group_window = Window.partitionBy(*within)
    totals_df = (
        salted_df.groupBy(*within, "_salt")
        .agg(*agg_exprs)
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted_df.join(totals_df, [*within, "_salt"]).select(
        *df.columns, *aggregates
    )


def max_normalize(
    df: DataFrame, columns: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``columns`` (output name: source column), dividing each source by its maximum, or by 1 if that is 0."""
    with_max_df = with_totals(
        materialize(df),
        {name: (F.max, source) for name, source in columns.items()},
        within,
    )
    return with_max_df.withColumns(
        {
            name: coalesce(try_divide(source, name), col(source).cast("double"))
            for name, source in columns.items()
        }
    )

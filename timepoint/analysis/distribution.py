"""Delay distribution statistics for histograms, box plots and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StringType

from timepoint.analysis.punctuality import ROUTE_DETAIL_COLUMNS
from timepoint.functions.numbers import sum_or_zero
from timepoint.operators.quantiles import (
    mean,
    observed_quantile,
    quantile,
    value_counts,
)
from timepoint.operators.reshape import drop_nulls
from timepoint.operators.totals import with_totals
from timepoint.sources import schemas
from timepoint.sources.frames import create_literal_df
from timepoint.sources.scratch import materialize

_WHISKER_IQR_MULTIPLIER = 1.5


def compute_histogram(delays: DataFrame, bins: int = 40) -> DataFrame:
    """Count events in equal-width bins from the minimum to the maximum delay, including empty bins.

    The last bin includes its upper bound. If all delays are equal, the range is padded by half a minute on each side.
    """
    counts = materialize(
        drop_nulls(delays, "delay_min")
        .groupBy("delay_min")
        .agg(count("*").alias("n_events"))
    ).withColumn("delay_min", col("delay_min").cast("double"))
    margin = when(col("least") == col("greatest"), 0.5).otherwise(0.0)
    counts_with_range = with_totals(
        counts, {"least": (F.min, "delay_min"), "greatest": (F.max, "delay_min")}
    ).withColumns(
        {
            "start": col("least") - margin,
            "span": col("greatest") - col("least") + 2 * margin,
        }
    )
    start = col("start")
    span = col("span")
    bin_no = col("bin_no")
    assigned_bin = least(
        floor((col("delay_min") - start) * bins / span) + 1, lit(bins)
    ).cast("int")
    # Explode the minimum delay into every bin so that empty bins get a row. Its events count only in its own bin.
    all_bins_if_min = when(
        col("delay_min") == col("least"), sequence(lit(1), lit(bins))
    )
    return (
        counts_with_range.withColumn(
            "bin_no", explode(all_bins_if_min.otherwise(array(assigned_bin)))
        )
        .groupBy("bin_no", "start", "span")
        .agg(
            sum_or_zero(when(bin_no == assigned_bin, col("n_events"))).alias("n_events")
        )
        .select(
            "bin_no",
            (start + (bin_no - 1) * span / bins).alias("bin_start"),
            (start + bin_no * span / bins).alias("bin_end"),
            "n_events",
        )
    )


def compute_box_plot_stats(delays: DataFrame, by: str = "reason") -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each value of ``by``."""
    stat_columns = ["q1", "median", "q3", "whisker_low", "whisker_high"]
    return (
        _with_box_plot_stats(delays, by)
        .groupBy(by, *stat_columns)
        .agg(
            F.sum("n").alias("n_events"),
            sum_or_zero(when(col("is_outlier"), col("n"))).alias("n_outliers"),
        )
        .select(by, "n_events", *stat_columns, "n_outliers")
    )


def find_box_plot_outliers(delays: DataFrame, by: str = "reason") -> DataFrame:
    """Return each delay outside its group's box plot whiskers, with its event count."""
    outliers = _with_box_plot_stats(delays, by).filter("is_outlier")
    return outliers.select(
        by, col("value").alias("delay_min"), col("n").alias("n_events")
    )


def _with_box_plot_stats(delays: DataFrame, by: str) -> DataFrame:
    window = Window.partitionBy(by)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    max_whisker_length = (q3 - q1) * _WHISKER_IQR_MULTIPLIER
    return (
        value_counts(drop_nulls(delays, by), [by], "delay_min")
        .withColumns(
            {
                "q1": quantile(0.25, window),
                "median": quantile(0.5, window),
                "q3": quantile(0.75, window),
            }
        )
        .withColumns(
            {
                "whisker_low": least(
                    F.min(when(value >= q1 - max_whisker_length, value)).over(window),
                    q1,
                ),
                "whisker_high": greatest(
                    F.max(when(value <= q3 + max_whisker_length, value)).over(window),
                    q3,
                ),
            }
        )
        .withColumn(
            "is_outlier", ~value.between(col("whisker_low"), col("whisker_high"))
        )
    )


def compute_route_quantiles(delays: DataFrame) -> DataFrame:
    """Compute each route's p50, p90 and p99 delay from observed values, without interpolation."""
    return (
        value_counts(drop_nulls(delays, "route_id"), ["route_id"], "delay_min")
        .groupBy("route_id")
        .agg(
            F.sum("n").alias("n_delays"),
            *(observed_quantile(p / 100).alias(f"p{p}") for p in (50, 90, 99)),
        )
    )


def profile_columns(delays: DataFrame, routes: DataFrame) -> DataFrame:
    """Return one row of summary statistics per event column and route detail column, scanning the events once.

    String columns get a distinct count and mode. Numeric columns, and dates as days since 1970, get a mean, spread
    and exact quartiles. Value counts for the route detail columns are derived from the counts of ``route_id``.
    """
    events = delays.select(*schemas.EVENT_COLUMNS)
    route_details = routes.select(*ROUTE_DETAIL_COLUMNS)
    event_counts = materialize(_count_values(events.withColumn("n", lit(1))))
    route_counts = event_counts.filter(col("column_name") == "route_id").select(
        col("text").alias("route_id"), "n"
    )
    counts = event_counts.unionByName(
        _count_values(
            routes.join(route_counts, "route_id").select(*ROUTE_DETAIL_COLUMNS, "n")
        )
    )
    column_types = create_literal_df(
        delays.sparkSession,
        [
            (field.name, field.dataType.typeName())
            for field in [*events.schema, *route_details.schema]
        ],
        schemas.schema(column_name=schemas.TEXT, kind=schemas.TEXT),
    )
    stats = _compute_string_stats(counts).unionByName(
        _compute_numeric_stats(counts), allowMissingColumns=True
    )
    return (
        column_types.join(stats, "column_name", "left")
        .withColumns(
            {
                "n_values": coalesce("n_values", lit(0)),
                "n_unique": when(col("kind") == "string", coalesce("n_unique", lit(0))),
                "std_value": when(col("kind") != "date", col("std_value")),
            }
        )
        .drop("kind")
    )


def _count_values(df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null value per column, weighting each row by ``n``."""
    value_structs = []
    for field in df.drop("n").schema:
        text, number = lit(None), lit(None)
        if isinstance(field.dataType, StringType):
            text = col(field.name)
        else:
            number = (
                unix_date(field.name)
                if isinstance(field.dataType, DateType)
                else col(field.name)
            )
        name = lit(field.name).alias("column_name")
        value_structs.append(
            struct(
                name,
                text.cast("string").alias("text"),
                number.cast("double").alias("number"),
            )
        )
    return (
        df.select(inline(array(*value_structs)), "n")
        .filter(col("text").isNotNull() | col("number").isNotNull())
        .groupBy("column_name", "text", "number")
        .agg(F.sum("n").alias("n"))
    )


def _compute_string_stats(counts: DataFrame) -> DataFrame:
    most_frequent = F.min(struct(-col("n"), "text"))
    return (
        drop_nulls(counts, "text")
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_unique"),
            most_frequent["text"].alias("top_value"),
            F.max("n").alias("top_freq"),
        )
    )


def _compute_numeric_stats(counts: DataFrame) -> DataFrame:
    squared_deviations = F.sum(F.pow(col("value") - col("mean"), 2) * col("n"))
    return (
        value_counts(counts, ["column_name"], "number", "n")
        .withColumn("mean", mean(Window.partitionBy("column_name")))
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            mean().alias("mean_value"),
            sqrt(try_divide(squared_deviations, F.sum("n") - 1)).alias("std_value"),
            F.min("value").alias("min_value"),
            *(quantile(p / 100).alias(f"p{p}") for p in (25, 50, 75)),
            F.max("value").alias("max_value"),
        )
    )

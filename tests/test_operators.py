"""The generic operators match their simpler but skew-prone reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    spark_partition_id,
    struct,
)

from tests.support import assert_same_rows, select
from timepoint.operators import quantiles, ranking, reshape, totals
from timepoint.operators.sequences import pair_with_previous
from timepoint.plans import sql_definition, timetable

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which one hot key holds about half of the rows."""
    rng = random.Random(1)
    values = [
        (n, rng.choice(["hot", f"group{rng.randrange(40)}"]), rng.randrange(-20, 200))
        for n in range(600)
    ]
    return spark.createDataFrame(
        [*values, (600, "alone", 5)], "id int, key string, amount int"
    )


@pytest.mark.parametrize("period", [1, 16, 1000])
def test_pair_with_previous_matches_lag_for_any_period(rows, period):
    lag = F.lag(struct("id")).over(Window.partitionBy("key").orderBy("amount", "id"))
    expected = rows.withColumn("previous", lag).dropna()
    assert_same_rows(
        pair_with_previous(
            rows, ["key"], ["amount", "id"], floor(rows.amount / period), ["id"]
        ),
        expected,
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_aggregation(rows, within):
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*within)
    expected = rows.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        ranking.with_running_totals(rows, order_by, {"so_far": col("amount")}, within),
        expected,
    )


@pytest.mark.parametrize("within", [[], ["key"]])
def test_totals_match_window_aggregation(rows, within):
    window = Window.partitionBy(*within)
    expected = rows.select("*", F.sum("amount").over(window), F.min("id").over(window))
    assert_same_rows(
        totals.with_totals(
            rows, {"sum": (F.sum, "amount"), "first": (F.min, "id")}, within
        ),
        expected,
    )


def test_max_normalize_returns_zeros_for_all_zero_column(spark):
    df = spark.createDataFrame([(0, 2), (0, 8)], "a int, b int")
    assert_same_rows(
        totals.max_normalize(df, {"norm_a": "a", "norm_b": "b"}),
        [(0, 2, 0.0, 0.25), (0, 8, 0.0, 1.0)],
    )


def test_quantiles_match_numpy(rows):
    levels = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    agg_exprs = [
        *map(quantiles.quantile, levels),
        *map(quantiles.observed_quantile, levels),
    ]
    expected = [
        (
            key,
            *np.quantile(values, levels).tolist(),
            *np.quantile(values, levels, method="inverted_cdf").tolist(),
        )
        for key, values in rows.groupBy("key").agg(collect_list("amount")).collect()
    ]
    assert_same_rows(
        quantiles.value_counts(rows, ["key"], "amount").groupBy("key").agg(*agg_exprs),
        expected,
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark):
    counts = {"none": 0, "one": 1, "ten": 10, "many": 205}
    repeated_df = reshape.repeat_rows(
        spark.createDataFrame(counts.items(), "key string, n long"),
        "n",
        copies_per_task=10,
    )
    assert_same_rows(
        repeated_df,
        [(key, copy_no) for key, n in counts.items() for copy_no in range(1, n + 1)],
    )
    assert (
        repeated_df.filter("key = 'many'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.parametrize("n", [0, 1, 77, 400])
def test_capped_arrivals_pruning_preserves_first_n_rows(spark, messy, n):
    expected = select(
        messy, sql_definition("capped_arrivals").replace("LIMIT 100000", f"LIMIT {n}")
    )
    assert_same_rows(timetable.capped_arrivals(spark, messy, n), expected)

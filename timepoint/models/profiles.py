"""Cluster routes by punctuality profile, so similar routes can get the same intervention."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, stddev_pop, struct

from timepoint.functions.measures import is_on_time_or_early, is_severe
from timepoint.operators.reshape import drop_nulls
from timepoint.sources.scratch import materialize
from timepoint.workers import run_concurrently

FEATURES = (
    "avg_delay_min",
    "std_delay_min",
    "share_over_5min",
    "share_on_time_or_early",
)

# Below this standard deviation, a feature is constant apart from floating-point noise.
_MIN_STDDEV = 1e-12


def cluster_routes(
    delays: DataFrame, k: int = 5, min_delays: int = 50, seed: int = 42, n_init: int = 3
) -> DataFrame:
    """Cluster routes with enough delays using k-means on standardized features, keeping the best of ``n_init`` runs."""
    profiles = materialize(
        drop_nulls(delays, "route_id", "delay_min")
        .groupBy("route_id")
        .agg(
            count("*").alias("n_delays"),
            avg("delay_min").alias("avg_delay_min"),
            stddev_pop("delay_min").alias("std_delay_min"),
            avg(is_severe().cast("int")).alias("share_over_5min"),
            avg(is_on_time_or_early().cast("int")).alias("share_on_time_or_early"),
        )
        .filter(col("n_delays") >= min_delays)
        .drop("n_delays")
    )
    feature_stats = profiles.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = {
        f"scaled_{name}": (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
        if (stddev or 0.0) > _MIN_STDDEV
    }
    if not scaled:
        return profiles.withColumn("cluster_no", lit(0))

    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(profiles.withColumns(scaled))
    fit_jobs = {
        f"start {i}": partial(
            KMeans(k=k, seed=seed + i, tol=0.01, predictionCol="cluster_no").fit,
            features_df,
        )
        for i in range(n_init)
    }
    best = min(
        run_concurrently(delays.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best.transform(features_df).select("route_id", *FEATURES, "cluster_no")

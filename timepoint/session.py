"""Build a Spark session with the settings that the jobs are tuned for.

Results never depend on these settings, so any other session works too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Only tables of bounded size have a broadcast hint. For other joins, AQE either broadcasts based on runtime size
    # or shuffles and splits skewed partitions, even if that adds an exchange.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every lookup table partition fits this threshold, to avoid sorting the events.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # These narrow rows compress well, so a 1 MB shuffle partition is too much work for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs run many short queries, so cache their generated code and disable call-site capture for column expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("timepoint").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()

"""Queries that train models on delay events. Predictive queries return predictions for the held-out last week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timepoint.models.forecast import forecast_route_delays
from timepoint.models.profiles import cluster_routes
from timepoint.models.reasons import predict_reasons
from timepoint.models.severe_risk import predict_severe_risk
from timepoint.models.trip_end import predict_end_delays
from timepoint.sources.network import Network


def trip_end_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a trip run's final delay from each of its stop calls."""
    network = Network(spark, data_dir)
    return predict_end_delays(network.delays, network.trips)


def severe_delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each planned arrival will be more than five minutes late."""
    network = Network(spark, data_dir)
    return predict_severe_risk(network.delays, network.trips, network.stop_times)


def delay_reason_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reason code for each event."""
    network = Network(spark, data_dir)
    return predict_reasons(network.delays, network.routes, network.stops)


def route_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's forecast and actual mean delay for every day of the held-out week."""
    return forecast_route_delays(Network(spark, data_dir).delays)


def route_profile_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster routes by punctuality profile."""
    return cluster_routes(Network(spark, data_dir).delays, k)

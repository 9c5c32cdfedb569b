"""The models cover the holdout week, outperform their baselines on it, and are free of target leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, when

from tests import networks
from tests.support import assert_same_rows, select
from timepoint.functions.measures import REASON_CODES
from timepoint.models.forecast import forecast_route_delays
from timepoint.models.reasons import predict_reasons
from timepoint.models.severe_risk import predict_severe_risk
from timepoint.models.trip_end import predict_end_delays
from timepoint.plans import predictions, sql_definition
from timepoint.sources.network import Network

CALLS_SQL = f"({sql_definition('parts/calls')})"
HOLDOUT_START_SQL = "(SELECT max(service_date) - 6 FROM delays)"
TRAINING_EVENTS_SQL = f"(FROM delays WHERE service_date < {HOLDOUT_START_SQL} AND route_id IS NOT NULL AND delay_min IS NOT NULL)"


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def modify_holdout_events(network, **overrides):
    """Return the delay events with the given columns overridden in the holdout week."""
    [(holdout_start,)] = select(network.data_dir, HOLDOUT_START_SQL)
    is_holdout = col("service_date") >= holdout_start
    return network.delays.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_end_delay_model_covers_all_non_final_calls(spark, messy, many_tasks):
    expected_sql = f"""
        SELECT *, first(delay_min) OVER from_the_end FROM {CALLS_SQL} WHERE service_date >= {HOLDOUT_START_SQL}
        WINDOW from_the_end AS (PARTITION BY service_date, trip_id ORDER BY planned_sec DESC, stop_id DESC)
        QUALIFY row_number() OVER from_the_end > 1
    """
    rows = predictions.trip_end_delay_model(spark, messy).collect()
    assert_same_rows([row[:-1] for row in rows], select(messy, expected_sql))
    assert all(math.isfinite(row.predicted_end_delay_min) for row in rows)


def test_end_delay_model_beats_current_delay_baseline(spark, large):
    calls = predictions.trip_end_delay_model(spark, large).toArrow().to_pandas()
    model_rmse, baseline_rmse = (
        ((calls[name] - calls.end_delay_min) ** 2).mean() ** 0.5
        for name in ("predicted_end_delay_min", "delay_min")
    )
    assert model_rmse <= 0.9 * baseline_rmse


def test_end_delay_model_has_no_leakage_from_later_calls(spark, sample):
    network = Network(spark, sample)
    is_afternoon = col("planned_arrival").rlike("^(1[2-9]|2)[0-9]?:[0-9]{2}:") & (
        length("planned_arrival") == 8
    )
    modified_df = modify_holdout_events(
        network,
        delay_min=col("delay_min") + is_afternoon.cast("int") * 30,
        reason=lit("other"),
    )
    before_df, after_df = (
        predict_end_delays(delays, network.trips)
        .where("planned_sec < 43200")
        .drop("end_delay_min")
        for delays in (network.delays, modified_df)
    )
    assert_same_rows(before_df, after_df)


def test_risk_model_covers_all_calls(spark, messy, many_tasks):
    expected_sql = f"SELECT * REPLACE (delay_min > 5 AS delay_min) FROM {CALLS_SQL} WHERE service_date >= {HOLDOUT_START_SQL}"
    rows = predictions.severe_delay_risk_model(spark, messy).collect()
    assert_same_rows([row[:-1] for row in rows], select(messy, expected_sql))
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_model_meets_auc_and_calibration_thresholds(spark, large):
    calls = predictions.severe_delay_risk_model(spark, large).toArrow().to_pandas()
    is_severe = calls.is_severe
    auc = (calls.risk.rank()[is_severe].mean() - (is_severe.sum() + 1) / 2) / (
        ~is_severe
    ).sum()
    assert auc >= 0.75
    assert calls.risk.mean() == pytest.approx(is_severe.mean(), abs=0.015)


def test_risk_model_has_no_leakage_from_holdout_delays(spark, sample):
    network = Network(spark, sample)
    modified_df = modify_holdout_events(
        network,
        delay_min=9 - col("delay_min"),
        actual_arrival=lit(None),
        reason=lit("other"),
    )
    before_df, after_df = (
        predict_severe_risk(delays, network.trips, network.stop_times).drop("is_severe")
        for delays in (network.delays, modified_df)
    )
    assert_same_rows(before_df, after_df)


def test_reason_model_covers_all_events_without_label_leakage(spark, messy, many_tasks):
    network = Network(spark, messy)
    predicted_df = predictions.delay_reason_model(spark, messy)
    expected = select(
        messy,
        f"FROM delays WHERE delay_min IS NOT NULL AND service_date >= {HOLDOUT_START_SQL}",
    )
    assert_same_rows(predicted_df.drop("predicted_reason"), expected)
    assert {row.predicted_reason for row in predicted_df.collect()} <= set(REASON_CODES)
    relabelled_df = predict_reasons(
        modify_holdout_events(network, reason=lit("congestion")),
        network.routes,
        network.stops,
    )
    assert_same_rows(relabelled_df.drop("reason"), predicted_df.drop("reason"))


def test_reason_model_beats_majority_class_baseline(spark, large):
    events = predictions.delay_reason_model(spark, large).toArrow().to_pandas()
    labelled = events[events.reason.isin(REASON_CODES)]
    baseline_accuracy = labelled.reason.value_counts(normalize=True).max()
    assert (
        labelled.predicted_reason == labelled.reason
    ).mean() >= baseline_accuracy + 0.12


def test_forecast_covers_all_known_routes_without_holdout_leakage(
    spark, messy, many_tasks
):
    expected_sql = f"""
        WITH known AS (SELECT DISTINCT route_id FROM {TRAINING_EVENTS_SQL})
        SELECT route_id, service_date, count(delay_min), avg(delay_min)
        FROM (SELECT route_id, {HOLDOUT_START_SQL} + unnest(range(7))::INT AS service_date FROM known)
        LEFT JOIN delays USING (route_id, service_date)
        GROUP BY ALL
    """
    forecast_df = predictions.route_delay_forecast(spark, messy)
    assert_same_rows(
        forecast_df.drop("forecast_delay_min"), select(messy, expected_sql)
    )
    assert all(math.isfinite(row.forecast_delay_min) for row in forecast_df.collect())
    modified_forecast_df = forecast_route_delays(
        modify_holdout_events(
            Network(spark, messy), delay_min=lit(50), route_id=lit("1")
        )
    )
    assert_same_rows(
        *(
            df.drop("n_delays", "avg_delay_min")
            for df in (forecast_df, modified_forecast_df)
        )
    )


def test_forecast_beats_global_mean_baseline(spark, large):
    [(global_mean,)] = select(
        large, f"SELECT avg(delay_min) FROM {TRAINING_EVENTS_SQL}"
    )
    daily = predictions.route_delay_forecast(spark, large).toArrow().to_pandas()
    model_error, baseline_error = (
        (abs(daily.avg_delay_min - pred) * daily.n_delays).sum()
        for pred in (daily.forecast_delay_min, global_mean)
    )
    assert model_error <= 0.7 * baseline_error


def test_route_clusters_have_low_within_cluster_variance(spark, data_dir):
    expected_sql = """
        SELECT route_id, avg(delay_min), stddev_pop(delay_min), avg((delay_min > 5)::INT), avg((delay_min <= 0)::INT)
        FROM delays WHERE route_id IS NOT NULL GROUP BY ALL HAVING count(delay_min) >= 50
    """
    rows = predictions.route_profile_clusters(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], select(data_dir, expected_sql))
    features = np.array([row[1:5] for row in rows])
    clusters = np.array([row.cluster_no for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters) <= set(range(5))
    within_cluster_sse = sum(
        scaled[clusters == n].var(axis=0).sum() * (clusters == n).sum()
        for n in set(clusters)
    )
    assert within_cluster_sse <= 0.35 * (scaled**2).sum()


@pytest.mark.parametrize("past_delays", [[], [0, 0, 0], [9, 9, 9], [0, 9], [0, 4, 9]])
def test_models_handle_small_or_constant_training_sets(spark, tmp_path, past_delays):
    def make_trip_events(day, delays):
        return [
            (day, "t1", f"s{n}", "r1", networks.format_time(60 * n), None, delay)
            for n, delay in enumerate(delays)
        ]

    events = (
        make_trip_events(networks.DAY_ONE, past_delays)
        + make_trip_events(date(2025, 11, 20), [1, 7]) * 25
    )
    network_dir = networks.write_network(
        tmp_path, **{**networks.SMALL_NETWORK, "delays": events}
    )
    [call] = predictions.trip_end_delay_model(spark, network_dir).collect()
    assert math.isfinite(call.predicted_end_delay_min)
    assert [
        0 <= row.risk <= 1
        for row in predictions.severe_delay_risk_model(spark, network_dir).collect()
    ] == [True] * 2
    assert (
        predictions.delay_reason_model(spark, network_dir)
        .select("predicted_reason")
        .collect()
        == [("on_time",)] * 50
    )
    forecast_df = predictions.route_delay_forecast(spark, network_dir).dropna(
        subset="forecast_delay_min"
    )
    assert forecast_df.count() == (7 if past_delays else 0)
    assert [
        row.cluster_no
        for row in predictions.route_profile_clusters(spark, network_dir).collect()
    ] == [0]


def test_forecast_predicts_constant_large_route_delay(spark, tmp_path):
    delay_by_route = {"late": 30, "punctual": 0}
    events = [
        (date(2025, 11, day), "t1", "A", r, None, None, d)
        for day in range(1, 29)
        for r, d in delay_by_route.items()
    ]
    forecast = predictions.route_delay_forecast(
        spark, networks.write_network(tmp_path, delays=events)
    ).collect()
    assert [
        row.forecast_delay_min - delay_by_route[row.route_id] for row in forecast
    ] == pytest.approx([0] * 14, abs=0.01)


def test_end_delay_model_learns_constant_large_delay_gain(spark, tmp_path):
    calls = [("A", "08:00:00", 0), ("B", "09:00:00", 90)]
    events = [
        (date(2025, 11, day), "t1", stop, "r1", time, None, d)
        for day in range(1, 29)
        for stop, time, d in calls
    ]
    network_dir = networks.write_network(
        tmp_path, **{**networks.SMALL_NETWORK, "delays": events}
    )
    predicted = [
        row.predicted_end_delay_min
        for row in predictions.trip_end_delay_model(spark, network_dir).collect()
    ]
    assert predicted == pytest.approx([90] * 7, abs=0.5)

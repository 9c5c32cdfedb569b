"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests import networks
from timepoint.plans import catalog
from timepoint.sources.scratch import materialize

QUERIES = catalog()


@pytest.fixture
def plans_of(spark, messy, many_tasks, monkeypatch):
    """Yield a function that returns a query's physical plans as text, including those of intermediate tables."""

    def get_physical_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    def collect_plans(name):
        plans = []
        original_parquet = DataFrameWriter.parquet

        def capture_plan_and_write(writer, path):
            plans.append(get_physical_plan(writer._df))
            original_parquet(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        result_df = QUERIES[name](spark, messy)
        return "\n".join([*plans, get_physical_plan(result_df)])

    # Disable AQE: static plans show exchange reuse without executing the query.
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield collect_plans
    for name in settings:
        spark.conf.unset(name)


def find_file_scans(plans, table):
    return [
        line
        for line in plans.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table", "columns"),
    [
        ("top_priority_routes", "delays", "route_id delay_min"),
        ("scenario_summary", "delays", "route_id delay_min"),
        ("worst_route_rankings", "delays", "route_id delay_min"),
        ("stop_scenario_summary", "delays", "stop_id delay_min"),
        ("frequent_severe_stops", "delays", "stop_id delay_min"),
        ("delay_concentration", "delays", "stop_id route_id delay_min"),
        ("delay_histogram", "delays", "delay_min"),
        ("delay_box_by_reason", "delays", "delay_min reason"),
        (
            "segment_delay_gain",
            "delays",
            "service_date trip_id stop_id planned_arrival delay_min",
        ),
        (
            "knock_on_delays",
            "delays",
            "service_date trip_id stop_id planned_arrival delay_min",
        ),
        (
            "missed_connections",
            "delays",
            "service_date trip_id stop_id planned_arrival delay_min",
        ),
        ("top_hotspot_stops", "stop_times", "stop_id"),
        ("headways", "stop_times", "trip_id arrival_time stop_id"),
        ("daily_headways", "stop_times", "trip_id arrival_time stop_id"),
        ("delay_events_ingest", "delay_files", "file_id feed_name csv_text"),
    ],
)
def test_large_table_is_scanned_once_in_jvm_without_forced_broadcasts(
    plans_of, name, table, columns
):
    plans = plans_of(name)
    [scan] = find_file_scans(plans, table)
    assert re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]) == columns.split()
    assert not re.search("Broadcast|Cartesian|Python|MapInArrow", plans)


def test_filters_are_pushed_down_to_scan(plans_of):
    [scan] = find_file_scans(plans_of("adhoc_sql"), "delays")
    assert "GreaterThan(delay_min,5)" in scan.partition("PushedFilters")[2]


def test_top_n_limits_are_applied_before_shuffle(plans_of):
    assert "TakeOrderedAndProject" in plans_of("busiest_stops")
    assert re.search(r"WindowGroupLimit .* Partial", plans_of("worst_stops_per_route"))


@pytest.mark.parametrize(
    ("name", "table", "n_scans"),
    [
        ("fewest_rides_from_hub", "stop_times", 2),
        ("trip_end_delay_model", "delays", 1),
        ("journey_replay", "stop_times", 1),
        ("journey_replay", "ridership", 1),
    ],
)
def test_iterative_queries_do_not_rescan_source_table(plans_of, name, table, n_scans):
    assert len(find_file_scans(plans_of(name), table)) == n_scans


def test_skew_join_splits_dominant_route_across_tasks(spark, tmp_path, monkeypatch):
    session, final_plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")

    def capture_plan_and_materialize(df):
        df.collect()
        final_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    for part in range(4):
        trips = [
            (f"{part}-{n}", "dominant" if n % 50 else f"r{n}", "daily")
            for n in range(3000)
        ]
        networks.write_table(
            tmp_path / "trips.parquet" / f"{part}.parquet", "trips", trips
        )
    monkeypatch.setattr(
        "timepoint.analysis.headways.materialize", capture_plan_and_materialize
    )
    data_dir = networks.write_network(
        tmp_path, stop_times=[], calendar_dates=[("daily", networks.DAY_ONE, 1)]
    )
    QUERIES["daily_headways"](session, data_dir)
    assert re.search(
        r"Join\(skew=true\) \[route_id#\d+, service_id#", "\n".join(final_plans)
    )

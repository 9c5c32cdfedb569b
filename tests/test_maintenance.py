"""Tests that corrections produce the same tables regardless of batching, replays or interruptions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import dayofmonth

from tests import networks
from tests.networks import DAY_ONE
from tests.support import assert_matches_sql, assert_same_rows, select
from timepoint.analysis import sketches
from timepoint.jobs import maintenance
from timepoint.plans import operations
from timepoint.sources import schemas
from timepoint.sources.files import StoragePath
from timepoint.sources.network import Network
from timepoint.sources.store import TableStore

DAY_TWO = date(2025, 11, 2)


def make_out_of_order_batches(messages_df):
    """Split messages into three batches, newest first, and append a duplicate of the second batch."""
    day = dayofmonth("issued_at")
    batches = [
        messages_df.filter(day > 6),
        messages_df.filter(day.between(3, 6)),
        messages_df.filter(day < 3),
    ]
    return [*batches, batches[1]]


def test_merge_handles_out_of_order_batches_after_interrupted_commit(
    spark, messy, tmp_path, monkeypatch
):
    network = Network(spark, messy)
    store = TableStore(spark, str(tmp_path))
    with store.update() as transaction:
        transaction.replace("events", network.delays, "service_date")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "publish_text", raise_interrupted)
        maintenance.apply_messages(store, network.delay_updates)
    store = TableStore(spark, str(tmp_path))
    assert_same_rows(store.read("events"), network.delays)

    for batch_df in make_out_of_order_batches(network.delay_updates):
        maintenance.apply_messages(store, batch_df)
    assert_matches_sql(store.read("events"), "delay_update_merge", messy)
    ignored_messages_sql = """
        SELECT DISTINCT * FROM delay_updates
        WHERE (change_type IN ('upsert', 'delete')) IS NOT TRUE
            OR (service_date::VARCHAR || trip_id || stop_id || planned_arrival) IS NULL
    """
    assert_same_rows(
        store.read("ignored_messages"), select(messy, ignored_messages_sql)
    )
    assert_matches_sql(
        maintenance.merge_corrections(spark, messy, str(tmp_path)),
        "delay_update_merge",
        messy,
    )


def test_daily_kpis_handle_out_of_order_batches(spark, messy, tmp_path):
    network = Network(spark, messy)
    for batch_df in make_out_of_order_batches(network.delay_updates):
        kpis_df = maintenance.update_daily_kpis(
            TableStore(spark, str(tmp_path)), network.delays, [batch_df]
        )
    assert_matches_sql(kpis_df, "daily_kpi_refresh", messy)


def test_delete_empties_its_date_partition_without_rewriting_others(spark, tmp_path):
    event_rows = [
        (day, "t", "s", "r", "08:00:00", None, 4, None) for day in (DAY_ONE, DAY_TWO)
    ]
    events_df = spark.createDataFrame(event_rows, schemas.EVENTS)
    deletes_df = spark.createDataFrame(
        [(1, datetime(2025, 11, 5, tzinfo=UTC), "delete", *event_rows[0])],
        schemas.MESSAGES,
    )
    store = TableStore(spark, str(tmp_path))
    maintenance.update_daily_kpis(store, events_df, [])
    day_two_files = store.read("daily_route_kpis", [DAY_TWO]).inputFiles()

    kpis_df = maintenance.update_daily_kpis(store, events_df, [deletes_df])
    assert_same_rows(kpis_df, [(DAY_TWO, "r", 1, 4.0, 0.0, 0.0)])
    assert kpis_df.inputFiles() == day_two_files


def test_low_cardinality_distinct_counts_are_exact(spark, data_dir):
    exact_counts_sql = """
        SELECT route_id, week_start, count(*), count(DISTINCT trip_id), count(DISTINCT stop_id)
        FROM (SELECT *, date_trunc('week', service_date)::DATE AS week_start FROM delays)
        WHERE route_id IS NOT NULL AND service_date IS NOT NULL
        GROUP BY route_id, ROLLUP (week_start)
    """
    assert_same_rows(
        operations.approx_observed_counts(spark, data_dir),
        select(data_dir, exact_counts_sql),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    events_df = spark.range(300_000).selectExpr(
        "'r' AS route_id",
        "date_add(DATE '2025-11-03', int(id / 50000)) AS service_date",
        "string(id % 200000) AS trip_id",
        "string(id % 20000) AS stop_id",
    )

    def estimate_distinct_counts(df):
        return set(
            sketches.estimate_weekly_counts(sketches.build_daily_sketches(df))
            .select("n_trips", "n_stops")
            .collect()
        )

    [counts] = estimate_distinct_counts(events_df)
    assert tuple(counts) == pytest.approx((200_000, 20_000), rel=0.03)
    assert estimate_distinct_counts(
        events_df.unionByName(events_df).repartition(5)
    ) == {counts}


def test_incremental_summary_preserves_earlier_days(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    initial_dir = networks.write_network(
        tmp_path / "first",
        delays=[(DAY_ONE, "a", "s", "r"), (DAY_TWO, "wrong", "s", "r")],
    )
    updated_dir = networks.write_network(
        tmp_path / "second", delays=[(DAY_TWO, "a", "s", "r"), (DAY_TWO, "b", "s", "r")]
    )
    maintenance.summarize_days(spark, initial_dir, store_dir)
    counts_df = maintenance.summarize_days(spark, updated_dir, store_dir, since=DAY_TWO)
    assert_same_rows(
        counts_df, [("r", date(2025, 10, 27), 3, 2, 1), ("r", None, 3, 2, 1)]
    )

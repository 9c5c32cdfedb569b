"""Streaming jobs converge to the batch result regardless of row order, micro-batch boundaries and restarts."""

import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from tests import deliveries, networks
from tests.networks import DAY_ONE
from tests.support import assert_matches_sql, assert_same_rows
from timepoint.jobs.maintenance import summarize_days
from timepoint.sources.files import StoragePath
from timepoint.sources.store import TableStore
from timepoint.streaming import events, messages
from timepoint.streaming.deliveries import ingest_delay_files
from timepoint.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def run_with_failures(monkeypatch):
    """Return a runner that feeds a job four files, failing it once just before a batch commit and once just after."""
    original_publish = StoragePath.publish_text

    def fail_before_commit(path, text):
        raise InterruptedError

    def fail_after_commit(path, text):
        original_publish(path, text)
        raise InterruptedError

    def run(job, table_dir, rows):
        for part, failing_publish in enumerate(
            [None, fail_before_commit, fail_after_commit, None]
        ):
            networks.write_table(
                table_dir / f"{part}.parquet", table_dir.stem, rows[part::4]
            )
            if failing_publish is None:
                result_df = job()
                continue
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(StoragePath, "publish_text", failing_publish)
                job()
        return result_df

    return run


@pytest.mark.parametrize(
    ("job", "source", "definition"),
    [
        (events.track_route_priority, "delays", "route_priority"),
        (events.track_delay_windows, "delays", "stream_delay_windows"),
        (events.track_disruptions, "delays", "stream_disruption_episodes"),
        (messages.track_trip_status, "delay_updates", "stream_trip_status"),
        (messages.track_update_lag, "delay_updates", "stream_update_lag"),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, tmp_path, run_with_failures, job, source, definition
):
    tables = networks.generate_dirty_tables()
    source_rows = tables.pop(source)
    data_dir = networks.write_network(tmp_path / "network", **tables)
    table_dir = tmp_path / "network" / f"{source}.parquet"
    store_dir = str(tmp_path / "store")
    result_df = run_with_failures(
        lambda: job(spark, data_dir, store_dir, ONE_FILE_PER_BATCH),
        table_dir,
        source_rows,
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, definition, data_dir)


def test_delay_files_are_ingested_exactly_once(
    spark, data_dir, tmp_path, run_with_failures
):
    files = deliveries.load_raw_delay_files(data_dir)
    input_dir = tmp_path / "delay_files.parquet"
    store_dir = str(tmp_path / "store")
    totals_df = run_with_failures(
        lambda: ingest_delay_files(
            spark, str(input_dir), store_dir, ONE_FILE_PER_BATCH
        ),
        input_dir,
        files,
    )

    distinct_files = {(file[1], file[3]): file for file in files}.values()
    assert len(distinct_files) < len(files)
    accepted, rejected = deliveries.read_delay_files(distinct_files)
    delays_by_feed_day = defaultdict(list)
    for event in accepted:
        delays_by_feed_day[event[2:4]].append(event[9])
    expected = []
    for feed_day, delays in delays_by_feed_day.items():
        non_null = [delay for delay in delays if delay is not None]
        expected.append(
            (
                *feed_day,
                len(delays),
                fmean(non_null) if non_null else None,
                sum(d > 5 for d in non_null) / len(delays),
            )
        )
    assert_same_rows(totals_df, expected)
    store = TableStore(spark, store_dir)
    assert_same_rows(
        store.read("delays").drop("file_id"), [event[1:] for event in accepted]
    )
    assert_same_rows(
        store.read("delay_rejects").drop("file_id", "raw_record"),
        [record[1:] for record in rejected],
    )


def test_ingests_files_from_initially_empty_directory(spark, tmp_path):
    feed_dir = tmp_path / "inbox" / "city"
    store_dir = str(tmp_path / "store")
    feed_dir.mkdir(parents=True)
    assert ingest_delay_files(spark, str(feed_dir.parent), store_dir).collect() == []
    for name, delay in (("first", 8), ("first again", 8), ("second", 2)):
        (feed_dir / f"{name}.csv").write_text(deliveries.make_delay_csv(delay))
    assert_same_rows(
        ingest_delay_files(spark, str(feed_dir.parent), store_dir),
        [("city", DAY_ONE, 2, 5.0, 0.5)],
    )


def test_processing_time_trigger_picks_up_files_until_stopped(spark, tmp_path):
    store_dir = str(tmp_path / "store")

    def write_input_file(batch_id):
        event = (DAY_ONE, "t", "s", "r", None, "08:01:00", 2 + 8 * batch_id)
        networks.write_table(tmp_path / f"{batch_id}.parquet", "delays", [event])
        (tmp_path / f"{batch_id}.parquet").rename(
            tmp_path / "delays.parquet" / f"{batch_id}.parquet"
        )

    (tmp_path / "delays.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            events.track_delay_windows,
            spark,
            str(tmp_path),
            store_dir,
            TriggerConfig(every="1 second"),
        )
        deadline = time.monotonic() + 120
        for batch_id in range(2):
            write_input_file(batch_id)
            while (
                TableStore(spark, store_dir).mark("delay_windows") != batch_id
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        for stream in spark.streams.active:
            stream.stop()
    assert_same_rows(
        future.result(), [("r", datetime(2025, 11, 1, 8, tzinfo=UTC), 2, 6.0, 0.5)]
    )


def test_late_event_merges_two_episodes_across_midnight(spark, tmp_path):
    def process_batch(name, *batch_events):
        rows = [
            (day, trip, "s", "r", None, arrival, 9)
            for day, trip, arrival in batch_events
        ]
        networks.write_table(
            tmp_path / "delays.parquet" / f"{name}.parquet", "delays", rows
        )
        return events.track_disruptions(
            spark, str(tmp_path), str(tmp_path / "store")
        ).drop("route_id", "max_delay_min")

    def make_timestamp(day, hour, minute):
        return datetime(2025, 11, day, hour, minute, tzinfo=UTC)

    tuesday = date(2025, 11, 4)
    morning_events = [
        (DAY_ONE, "a", "10:00:00"),
        (DAY_ONE, "b", "10:15:00"),
        (DAY_ONE, "c", "10:30:01"),
    ]
    midnight_events = [
        (tuesday, "a", "23:40:00"),
        (tuesday, "b", "23:50:00"),
        (tuesday, "b", "24:20:00"),
        (tuesday, "c", "24:25:00"),
    ]
    morning_episode = (make_timestamp(1, 10, 0), make_timestamp(1, 10, 15), 2, 2)
    before_midnight = (make_timestamp(4, 23, 40), make_timestamp(4, 23, 50), 2, 2)
    after_midnight = (make_timestamp(5, 0, 20), make_timestamp(5, 0, 25), 2, 2)
    merged_episode = (make_timestamp(4, 23, 40), make_timestamp(5, 0, 25), 5, 3)
    assert_same_rows(
        process_batch("first", *morning_events, *midnight_events),
        [morning_episode, before_midnight, after_midnight],
    )
    assert_same_rows(
        process_batch("late", (date(2025, 11, 5), None, "00:05:00")),
        [morning_episode, merged_episode],
    )


def test_late_event_does_not_rewrite_other_date_partitions(spark, tmp_path):
    def process_batch(name, rows):
        networks.write_table(
            tmp_path / "delays.parquet" / f"{name}.parquet", "delays", rows
        )
        events.track_disruptions(spark, str(tmp_path), str(tmp_path / "store"))
        events.track_delay_windows(spark, str(tmp_path), str(tmp_path / "store"))
        store = TableStore(spark, str(tmp_path / "store"))
        return [
            set(store.read(table).inputFiles())
            for table in ("sightings", "episodes", "delay_windows")
        ]

    month_events = [
        (date(2025, 11, day), trip, "s", "r", None, "10:00:00", 9)
        for day in range(1, 29)
        for trip in "ab"
    ]
    files_before = process_batch("month", month_events)
    files_after = process_batch("late", [(DAY_ONE, "c", "s", "r", None, "10:05:00", 9)])
    assert [
        (len(old), len(old - new)) for old, new in zip(files_before, files_after)
    ] == [(28, 1), (28, 1), (28, 0)]


def test_batch_replay_is_idempotent_when_another_job_shares_store(
    spark, tmp_path, monkeypatch
):
    data_dir = networks.write_network(tmp_path / "network", **networks.SMALL_NETWORK)
    store_dir = str(tmp_path / "store")
    original_publish = StoragePath.publish_text

    def fail_after_commit(path, text):
        original_publish(path, text)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(StoragePath, "publish_text", fail_after_commit)
        events.track_delay_windows(spark, data_dir, store_dir)
    summarize_days(spark, data_dir, store_dir)
    assert (
        sum(
            row.n_events
            for row in events.track_delay_windows(spark, data_dir, store_dir).collect()
        )
        == 7
    )

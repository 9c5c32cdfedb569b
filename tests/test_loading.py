"""Tests for the jobs that load raw feed archives and delay files into the warehouse."""

from datetime import date

import pytest

from tests import deliveries, networks
from tests.support import assert_same_rows, select
from timepoint.analysis.scenario import Improvement
from timepoint.errors import MissingInputError, OutputConflictError
from timepoint.jobs import loading, refresh
from timepoint.plans import feeds, sql_definition, timetable
from timepoint.sources import schemas
from timepoint.sources.network import Network
from timepoint.sources.store import TableStore, StoreTransaction


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


def write_feed_files(folder, **files):
    """Write one ZIP archive or delay CSV per feed into a new directory."""
    folder.mkdir()
    for feed, content in files.items():
        if isinstance(content, bytes):
            (folder / f"{feed}.zip").write_bytes(content)
        else:
            (folder / f"{feed}.csv").write_text(content)
    return str(folder)


def write_feeds_as_networks(data_dir, tmp_path):
    """Write each current feed to its own network directory without Spark, yielding (feed name, path)."""
    events, _ = deliveries.read_delay_files(deliveries.load_raw_delay_files(data_dir))
    for archive in deliveries.read_archives(data_dir):
        if archive["is_current"]:
            tables = {
                name: [
                    [
                        row.get(field.name) if field.dataType == schemas.TEXT else None
                        for field in schema
                    ]
                    for row in archive["tables"].get(f"{name}.txt", [])
                ]
                for name, schema in schemas.TIMETABLE.items()
            }
            delays = [event[3:] for event in events if event[2] == archive["feed_name"]]
            network_dir = tmp_path / str(archive["archive_id"])
            tables |= {"delays": delays, "delay_updates": [], "ridership": []}
            yield archive["feed_name"], networks.write_network(network_dir, **tables)


def test_loaded_row_counts_match_source(spark, data_dir):
    expected = [
        (
            archive["feed_name"],
            name,
            archive["archive_id"],
            len(archive["tables"][f"{name}.txt"]),
        )
        for archive in deliveries.read_archives(data_dir)
        for name in schemas.TIMETABLE
        if archive["is_current"] and f"{name}.txt" in archive["tables"]
    ]
    assert_same_rows(feeds.gtfs_feed_ingest(spark, data_dir), expected)


def test_load_report_matches_per_feed_reference_sql(spark, data_dir, tmp_path):
    expected = []
    for feed, network_dir in write_feeds_as_networks(data_dir, tmp_path):
        counts = dict(select(network_dir, sql_definition("network_counts")))
        [headway_stats] = select(
            network_dir,
            f"SELECT count(*), avg(headway_min) FROM ({sql_definition('headways')})",
        )
        [delay_kpis] = select(network_dir, sql_definition("delay_kpis"))
        expected.append(
            (
                feed,
                counts["routes"],
                counts["trips"],
                counts["stops"],
                *headway_stats,
                *delay_kpis,
            )
        )
    assert_same_rows(feeds.feed_load_job(spark, data_dir), expected)


def test_refresh_report_matches_per_feed_reference_sql(spark, data_dir, tmp_path):
    expected = []
    for feed, network_dir in write_feeds_as_networks(data_dir, tmp_path):
        summary = {
            (row[0], row[2]): (row[1], row[4])
            for row in select(network_dir, sql_definition("management_summary"))
        }
        [n_events] = select(network_dir, "SELECT count(*) FROM delays")
        top_route, top_stop = (
            summary.get((section, 1), (None, None)) for section in ("route", "stop")
        )
        expected.append(
            (
                feed,
                *n_events,
                *top_route,
                *top_stop,
                *(summary["scenario", n][1] for n in (1, 2, 4)),
            )
        )
    assert_same_rows(feeds.full_refresh_job(spark, data_dir), expected)


def test_load_casts_known_columns_and_preserves_extra_columns(
    spark, tmp_path, warehouse
):
    loading.load_timetables(
        spark,
        write_feed_files(tmp_path / "in", city=deliveries.make_feed_archive()),
        warehouse,
    )
    assert_same_rows(
        spark.sql(
            "SELECT feed_name, stop_id, stop_name, stop_lat, stop_lon, extra_columns FROM stops"
        ),
        [
            ("city", "007", 'Mill, "East"', 52.5, 13.4, {"platform": "2a"}),
            ("city", "NA", "Pier", None, None, {"platform": None}),
        ],
    )
    assert_same_rows(
        spark.sql("SELECT route_short_name, route_type FROM routes"),
        [("010", 3), (None, None)],
    )
    assert_same_rows(
        spark.sql("SELECT monday, sunday, start_date, end_date FROM calendar"),
        [(1, None, date(2025, 11, 1), None)],
    )
    assert_same_rows(
        spark.sql("SELECT exception_date, exception_type FROM calendar_dates"),
        [(date(2025, 11, 3), 2)],
    )


def test_load_fully_overwrites_loaded_feeds_and_preserves_others(
    spark, tmp_path, warehouse
):
    full_archive = deliveries.make_feed_archive()
    loading.load_timetables(
        spark,
        write_feed_files(
            tmp_path / "first",
            city=full_archive,
            coast=full_archive,
            hills=full_archive,
        ),
        warehouse,
    )
    reload_dir = write_feed_files(
        tmp_path / "second",
        city=deliveries.make_feed_archive(calendar=None, stops="stop_id\nnew\n"),
        coast=b"?",
    )
    for _ in range(2):
        loading.load_timetables(spark, reload_dir, warehouse)
        store = TableStore(spark, warehouse)
        assert_same_rows(
            store.read("stops").groupBy("feed_name").count(),
            [("city", 1), ("coast", 2), ("hills", 2)],
        )
        assert_same_rows(
            store.read("calendar").select("feed_name"), [("coast",), ("hills",)]
        )


def test_failed_load_leaves_existing_tables_unchanged(
    spark, tmp_path, warehouse, monkeypatch
):
    loading.load_timetables(
        spark,
        write_feed_files(tmp_path / "first", city=deliveries.make_feed_archive()),
        warehouse,
    )
    original_replace_parts = StoreTransaction.replace_parts

    def fail_on_trips(transaction, name, *args):
        if name == "trips":
            raise OSError("the disk is full")
        return original_replace_parts(transaction, name, *args)

    monkeypatch.setattr(StoreTransaction, "replace_parts", fail_on_trips)
    with pytest.raises(OSError, match="disk is full"):
        loading.load_timetables(
            spark,
            write_feed_files(
                tmp_path / "second",
                city=deliveries.make_feed_archive(stops="stop_id\nnew\n"),
            ),
            warehouse,
        )
    assert_same_rows(
        TableStore(spark, warehouse).read("stops").select("stop_id"),
        [("007",), ("NA",)],
    )


def test_delay_load_overwrites_table_only_when_input_files_exist(
    spark, tmp_path, warehouse
):
    loading.load_delay_files(
        spark,
        write_feed_files(tmp_path / "first", city=deliveries.make_delay_csv(1, 2)),
        warehouse,
    )
    loading.load_delay_files(
        spark,
        write_feed_files(
            tmp_path / "second", city=deliveries.make_delay_csv(3, "late")
        ),
        warehouse,
    )
    for empty_or_missing_dir in (
        write_feed_files(tmp_path / "none"),
        str(tmp_path / "absent"),
    ):
        assert (
            loading.load_delay_files(spark, empty_or_missing_dir, warehouse).collect()
            == []
        )
    store = TableStore(spark, warehouse)
    assert_same_rows(store.read("delays").select("record_no", "delay_min"), [(1, 3)])
    assert_same_rows(
        store.read("delay_rejects").select("record_no", "fault"), [(2, "bad_delay")]
    )


def test_load_feeds_requires_archives_but_not_delays(spark, tmp_path, warehouse):
    with pytest.raises(MissingInputError, match="no timetable archives"):
        loading.load_feeds(spark, str(tmp_path / "absent"), warehouse)
    report_df = loading.load_feeds(
        spark,
        write_feed_files(tmp_path / "in", city=deliveries.make_feed_archive()),
        warehouse,
    )
    assert_same_rows(report_df, [("city", 2, 3, 2, 1, 30.0, 0, None, None, None)])
    store = TableStore(spark, warehouse)
    assert_same_rows(
        store.read("headway_stats"), [("city", "r1", 1, 30.0, 30.0, 30.0, 30.0)]
    )
    assert not store.has("delays")


def test_extract_network_writes_single_feed_to_directory(spark, tmp_path, warehouse):
    archive_dir = write_feed_files(
        tmp_path / "in",
        city=deliveries.make_feed_archive(calendar=None),
        coast=deliveries.make_feed_archive(),
    )
    loading.load_feeds(
        spark,
        archive_dir,
        warehouse,
        write_feed_files(tmp_path / "delays", city=deliveries.make_delay_csv(9)),
    )
    network_dir = str(tmp_path / "city")
    loading.extract_network(spark, warehouse, "city", network_dir)

    tables = Network(spark, network_dir).loaded_tables()
    assert tables == [
        "calendar_dates",
        "delays",
        "routes",
        "stop_times",
        "stops",
        "trips",
    ]
    assert_same_rows(
        timetable.network_counts(spark, network_dir),
        [("routes", 2), ("trips", 3), ("stops", 2)],
    )
    with pytest.raises(OutputConflictError):
        loading.extract_network(spark, warehouse, "coast", network_dir)
    with pytest.raises(MissingInputError, match="not loaded"):
        loading.extract_network(spark, warehouse, "moon", str(tmp_path / "moon"))


def test_interrupted_refresh_resumes_and_recomputes_only_changed_stages(
    spark, tmp_path, warehouse, monkeypatch
):
    archive_dir = write_feed_files(
        tmp_path / "in",
        city=deliveries.make_feed_archive(),
        coast=deliveries.make_feed_archive(),
    )
    delay_dir = write_feed_files(
        tmp_path / "delays", city=deliveries.make_delay_csv(9, 3)
    )

    def raise_interrupted(*_):
        raise InterruptedError

    def get_table_files(table):
        return TableStore(spark, warehouse).read(table).inputFiles()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh.scoring, "score_stops", raise_interrupted)
        refresh.full_refresh(spark, archive_dir, warehouse, delay_dir)
    assert not TableStore(spark, warehouse).has("prioritized_routes")
    stops_files = get_table_files("stops")
    kpi_files = get_table_files("route_delay_kpis")

    no_delays_row = ("coast", 0, "r1", 0.3, "007", 0.3, 0.0, 0.0, 0.0)
    resumed_df = refresh.full_refresh(spark, archive_dir, warehouse, delay_dir)
    assert_same_rows(
        resumed_df, [("city", 2, "r1", 1.0, "007", 1.0, 12.0, 6.0, 0.5), no_delays_row]
    )
    lower_factor_df = refresh.full_refresh(
        spark, archive_dir, warehouse, delay_dir, improvement=Improvement(factor=0.25)
    )
    assert_same_rows(
        lower_factor_df,
        [("city", 2, "r1", 1.0, "007", 1.0, 12.0, 9.0, 0.25), no_delays_row],
    )
    assert get_table_files("route_delay_kpis") == kpi_files

    (tmp_path / "delays" / "city.csv").write_text(deliveries.make_delay_csv(9, 3, 8))
    recomputed_df = refresh.full_refresh(spark, archive_dir, warehouse, delay_dir)
    assert_same_rows(
        recomputed_df,
        [("city", 3, "r1", 1.0, "007", 1.0, 20.0, 10.0, 0.5), no_delays_row],
    )
    assert get_table_files("stops") == stops_files


@pytest.mark.parametrize("job", [loading.load_feeds, refresh.full_refresh])
def test_rerun_reports_only_current_inputs(spark, tmp_path, warehouse, job):
    full_archive = deliveries.make_feed_archive()
    delay_dir = write_feed_files(
        tmp_path / "delays", city=deliveries.make_delay_csv(9, 3)
    )
    job(
        spark,
        write_feed_files(tmp_path / "first", city=full_archive, coast=full_archive),
        warehouse,
        delay_dir,
    )
    report_df = job(
        spark,
        write_feed_files(tmp_path / "second", city=full_archive, coast=b"?"),
        warehouse,
    )
    assert_same_rows(report_df.select("feed_name", "n_events"), [("city", 0)])
    store = TableStore(spark, warehouse)
    assert (store.read("feeds").count(), store.read("delays").count()) == (2, 2)


def test_reload_rewrites_only_changed_feed_bucket(spark, tmp_path, warehouse):
    def load_and_list_files():
        loading.load_timetables(spark, archive_dir, warehouse)
        return set(TableStore(spark, warehouse).read("stop_times").inputFiles())

    archive_dir = write_feed_files(
        tmp_path / "in",
        **{f"feed{n}": deliveries.make_feed_archive() for n in range(12)},
    )
    initial_files = load_and_list_files()
    (tmp_path / "in" / "feed0.zip").write_bytes(
        deliveries.make_feed_archive(
            stop_times="trip_id,stop_id,arrival_time\n1,007,\n"
        )
    )
    assert len(initial_files) > 2 and len(initial_files - load_and_list_files()) == 1
    assert TableStore(spark, warehouse).read("stop_times").count() == 11 * 4 + 1


def test_warehouse_sql_queries_all_stored_feeds(spark, sample):
    stop_names = {
        (archive["feed_name"], stop["stop_id"]): stop.get("stop_name")
        for archive in deliveries.read_archives(sample)
        if archive["is_current"]
        for stop in archive["tables"]["stops.txt"]
    }
    delays = {}
    for _, _, feed, day, _, stop, *_, delay, _ in deliveries.read_delay_files(
        deliveries.load_raw_delay_files(sample)
    )[0]:
        if (
            (feed, stop) in stop_names
            and day
            and day >= date(2025, 11, 8)
            and (delay or 0) > 5
        ):
            delays.setdefault((feed, stop), []).append(delay)
    most_delayed_stops = sorted(delays, key=lambda key: (-sum(delays[key]), key))[:20]
    expected = [
        (*key, stop_names[key], len(delays[key]), sum(delays[key]))
        for key in most_delayed_stops
    ]
    assert [
        tuple(row) for row in feeds.warehouse_sql(spark, sample).collect()
    ] == expected


def test_querying_empty_warehouse_raises(spark, warehouse):
    with pytest.raises(MissingInputError, match="nothing has been loaded"):
        loading.query_warehouse(spark, warehouse, "SELECT 1")

"""Tests for CSV exports and the reporting jobs that read and write them."""

import csv
from collections import Counter

import pytest

from tests import networks
from tests.support import assert_matches_sql, assert_same_rows, select
from timepoint.analysis.scoring import PriorityWeights
from timepoint.errors import MissingColumnError, MissingInputError, OutputConflictError
from timepoint.jobs import reporting
from timepoint.plans import punctuality
from timepoint.sources import schemas
from timepoint.sources.exports import read_export, read_numbered_export, write_export


def read_exported_records(export_dir):
    records = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_export_round_trip_preserves_values(spark, tmp_path):
    names = [
        *networks.EDGE_CASE_NAMES,
        '"',
        '""',
        "#",
        "\r",
        "\n",
        " ",
        "\N{BOM}",
        "null",
        "\\N",
        "\x00",
        "x" * 100_000,
    ]
    rows = [
        (name, name, (-1.1) ** (n * 9), 1 / 7**n, n) for n, name in enumerate(names)
    ] + [(None,) * 5]
    source_df = spark.createDataFrame(rows, schemas.EXPORTS["stop_activity_kpis"])
    for _ in range(2):
        write_export(source_df, str(tmp_path), "stop_activity_kpis")
    result_df = read_export(spark, str(tmp_path), "stop_activity_kpis")
    assert Counter(result_df.collect()) == Counter(
        source_df.replace("", None).collect()
    )
    records = read_exported_records(tmp_path / "stop_activity_kpis")
    assert [record["stop_name"] for record in records] == [row[1] or "" for row in rows]


def test_read_export_resolves_columns_by_name_in_single_file(spark, tmp_path):
    (tmp_path / "scenario_summary.csv").write_text(
        "value,note,metric\n0.5,ignored,007\n"
    )
    assert read_export(spark, str(tmp_path), "scenario_summary").collect() == [
        ("007", 0.5)
    ]
    with pytest.raises(MissingColumnError, match="lacks the columns hour"):
        read_export(
            spark, str(tmp_path), "scenario_summary", schemas.schema(hour=schemas.INT)
        )


def test_read_export_rejects_incomplete_write(spark, tmp_path):
    write_export(
        spark.createDataFrame([("m", 1.0)], "metric string, value double"),
        str(tmp_path),
        "scenario_summary",
    )
    (tmp_path / "scenario_summary" / "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="no finished export"):
        read_export(spark, str(tmp_path), "scenario_summary")


def test_write_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.csv").write_text("keep me")
    with pytest.raises(OutputConflictError, match="mine.csv"):
        write_export(spark.range(1), str(tmp_path), "notes")
    assert (tmp_path / "notes" / "mine.csv").read_text() == "keep me"


def test_delay_events_export_is_complete_and_sorted(spark, data_dir):
    rows = sorted(punctuality.delay_events_export(spark, data_dir).collect())
    assert [row.row_no for row in rows] == list(range(1, len(rows) + 1))
    sort_keys = [
        [
            (row[name] is None, row[name])
            for name in ("service_date", "route_id", "trip_id", "stop_id")
        ]
        for row in rows
    ]
    assert sort_keys == sorted(sort_keys)
    events = [
        [None if value == "" else value for value in row]
        for row in select(data_dir, "FROM delays")
    ]
    assert_same_rows([row[1:] for row in rows], events)


def test_row_numbers_follow_file_name_order(spark, tmp_path):
    write_export(
        spark.range(0, 500, 1, 40).selectExpr("'a\nb' AS metric", "id + 1 AS value"),
        str(tmp_path),
        "scenario_summary",
    )
    assert_same_rows(
        read_numbered_export(spark, str(tmp_path), "scenario_summary"),
        [(n, "a\nb", n) for n in range(1, 501)],
    )


def test_export_pipeline_matches_reference_sql(spark, sample, tmp_path, many_tasks):
    output_dir = str(tmp_path)
    reporting.export_kpi_tables(spark, sample, output_dir)
    reporting.export_punctuality(spark, sample, output_dir)
    reporting.find_stop_hotspots(spark, sample, output_dir)
    with pytest.raises(MissingInputError, match="scenario_summary"):
        reporting.summarize_exports(spark, output_dir)

    assert_matches_sql(
        reporting.prioritize_routes_from_exports(spark, output_dir),
        "route_priority",
        sample,
    )
    assert_matches_sql(
        reporting.run_scenario_from_exports(spark, output_dir),
        "scenario_routes",
        sample,
    )
    assert_matches_sql(
        reporting.summarize_exports(spark, output_dir), "management_summary", sample
    )
    assert_matches_sql(
        read_export(spark, output_dir, "hour_delay_kpis"), "hour_delay_kpis", sample
    )
    for export_dir in tmp_path.iterdir():
        assert (
            list(read_exported_records(export_dir)[0])
            == schemas.EXPORTS[export_dir.name].names
        )
    sort_columns = {
        "prioritized_routes": "priority_score",
        "stop_hotspot_kpis": "hotspot_score",
        "stop_activity_kpis": "n_arrivals",
    }
    for name, column in sort_columns.items():
        values = [
            round(float(record[column]), 9)
            for record in read_exported_records(tmp_path / name)
        ]
        assert values == sorted(values, reverse=True)


def test_rerun_with_new_weights_overwrites_ranking(spark, small, tmp_path):
    reporting.prioritize_routes(spark, small, str(tmp_path))
    reporting.prioritize_routes(
        spark, small, str(tmp_path), PriorityWeights(impact=0, trips=1, severe_share=0)
    )
    assert [
        record["route_id"]
        for record in read_exported_records(tmp_path / "prioritized_routes")
    ] == ["r1", "r2", "r3", "r4"]


def test_route_delay_export_is_skipped_or_truncated_without_delays(
    spark, small, tmp_path
):
    no_delays_dir = networks.write_network(
        tmp_path / "quiet", **{**networks.SMALL_NETWORK, "delays": []}
    )
    output_dir = tmp_path / "exports"
    schedule_exports = [("route_schedule_kpis", 4, 7), ("stop_activity_kpis", 2, 9)]

    assert_same_rows(
        reporting.export_kpi_tables(spark, no_delays_dir, str(output_dir), top_stops=2),
        schedule_exports,
    )
    assert not (output_dir / "delay_kpis_route").exists()
    assert_same_rows(
        reporting.export_kpi_tables(spark, small, str(output_dir), 2),
        [*schedule_exports, ("delay_kpis_route", 3, 7)],
    )
    assert_same_rows(
        reporting.export_kpi_tables(spark, no_delays_dir, str(output_dir), top_stops=2),
        schedule_exports,
    )
    assert read_exported_records(output_dir / "delay_kpis_route") == []

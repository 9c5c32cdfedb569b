"""End-to-end CLI tests, from loading a feed archive to producing a management summary."""

import pytest

from tests import deliveries
from timepoint.cli import COMMANDS, main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    return run_cli


def test_archive_to_summary_end_to_end(run, tmp_path):
    archive = tmp_path / "city.zip"
    warehouse = tmp_path / "warehouse"
    exports = tmp_path / "exports"
    archive.write_bytes(deliveries.make_feed_archive())
    run("load-timetables", archive, warehouse)
    run("extract-network", warehouse, "city", tmp_path / "timetable")
    run(
        "generate-events",
        tmp_path / "timetable",
        tmp_path / "delays/city",
        "--size=3",
        "--service-date=2026-01-05",
    )
    assert (
        run("load-delay-files", tmp_path / "delays", warehouse).count("2026-01-05") == 3
    )
    run("extract-network", warehouse, "city", tmp_path / "city")
    for job in ("export-kpi-tables", "export-punctuality", "find-stop-hotspots"):
        run(job, tmp_path / "city", exports)
    trips_only_weights = [
        "--weights-trips=0.75",
        "--weights-impact=0",
        "--weights-severe-share=0",
    ]
    run("prioritize-routes-from-exports", exports, *trips_only_weights)
    run("run-scenario-from-exports", exports, "--improvement-factor", 0.25)
    assert "|route|r1|1|010|0.75|" in run("summarize-exports", exports).replace(" ", "")


def test_query_prints_or_exports_results(run, small, tmp_path):
    output = run("query", "busiest_routes", small, "--n=1")
    assert "Harbour Line" in output and "Night Ring" not in output
    assert run("query", "busiest_routes", small, "--export-to", tmp_path) == ""
    assert any(
        "Harbour Line" in path.read_text()
        for path in (tmp_path / "busiest_routes").glob("*.csv")
    )


def test_sql_binds_parameters(run, small):
    assert "Südtor" in run(
        "sql",
        small,
        "SELECT stop_name FROM stops WHERE stop_id = :stop",
        "--bind",
        "stop=B",
    )


def test_missing_input_is_reported_without_traceback(spark, tmp_path, capsys):
    assert (
        main(["export-kpi-tables", str(tmp_path), str(tmp_path / "exports")], spark)
        == 1
    )
    assert "'routes' is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command", ["query", *(job.__name__.replace("_", "-") for job in COMMANDS)]
)
def test_every_command_has_help(command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])


def test_sql_opens_warehouse_and_binds_typed_parameters(run, tmp_path):
    (tmp_path / "city.zip").write_bytes(deliveries.make_feed_archive())
    run("load-timetables", tmp_path / "city.zip", tmp_path / "warehouse")
    statement = "SELECT stop_id, date_add(:day, 1) FROM stops WHERE feed_name = :feed ORDER BY 1 DESC LIMIT :n"
    output = run(
        "sql",
        tmp_path / "warehouse",
        statement,
        "--bind",
        "feed=city",
        "n:int=1",
        "day:date=2025-11-30",
    )
    assert "NA" in output and "2025-12-01" in output and "007" not in output

"""Queries over raw input files, stored in the data directory as the ``feed_archives`` and ``delay_files`` tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint.analysis.versions import diff_feed_versions
from timepoint.jobs import loading, refresh
from timepoint.sources.archives import (
    UnpackedArchives,
    profile_members,
    scan_member,
    validate_archives,
)
from timepoint.sources.deliveries import read_archives
from timepoint.sources.network import table_path
from timepoint.sources.scratch import new_temp_path

_STOP_TIMES_MEMBER = "stop_times.txt"

_WORST_STOPS_SQL = """
    SELECT feed_name, stop_id, stop_name, n_events, total_delay_min
    FROM (
        SELECT feed_name, stop_id, count(*) AS n_events, sum(delay_min) AS total_delay_min
        FROM delays
        WHERE service_date >= :since AND delay_min > :min_delay
        GROUP BY feed_name, stop_id
    )
    JOIN stops USING (feed_name, stop_id)
    ORDER BY total_delay_min DESC, feed_name, stop_id
    LIMIT :n
"""


def gtfs_zip_scan(
    spark: SparkSession, data_dir: str, member: str = _STOP_TIMES_MEMBER
) -> DataFrame:
    """Read the numbered records of one member (stop times by default) directly from every readable archive."""
    records_df = scan_member(read_archives(spark, _archives_path(data_dir)), member)
    if member != _STOP_TIMES_MEMBER:
        return records_df
    return records_df.select(
        "archive_id",
        "record_no",
        "trip_id",
        "stop_id",
        "stop_sequence",
        "arrival_time",
        "departure_time",
    )


def feed_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which columns are present and populated in each archive member, based on its own header."""
    return profile_members(read_archives(spark, _archives_path(data_dir)))


def feed_archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's validation status, any failure reason, and whether it is the feed's current version."""
    validation_df = validate_archives(read_archives(spark, _archives_path(data_dir)))
    return validation_df.select(
        "archive_id", "feed_name", "status", "is_current", "detail"
    )


def feed_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stops, routes and trips added, removed or changed in each feed version."""
    return diff_feed_versions(
        UnpackedArchives(read_archives(spark, _archives_path(data_dir)))
    )


def gtfs_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed's current archive into typed tables, and count the rows written per feed and table."""
    return loading.load_timetables(
        spark, _archives_path(data_dir), new_temp_path(spark, "warehouse")
    )


def delay_events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delay files into the typed event table, and return it."""
    return loading.load_delay_files(
        spark, _delay_files_path(data_dir), new_temp_path(spark, "warehouse")
    )


def delay_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid delay records with their source file and rejection reason."""
    return loading.quarantine_delay_records(
        spark, _delay_files_path(data_dir), new_temp_path(spark, "warehouse")
    )


def feed_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load timetables and delays, and report each feed's size, headways and punctuality."""
    return loading.load_feeds(
        spark,
        _archives_path(data_dir),
        new_temp_path(spark, "warehouse"),
        _delay_files_path(data_dir),
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, and report each feed's top route, top stop and scenario savings."""
    return refresh.full_refresh(
        spark,
        _archives_path(data_dir),
        new_temp_path(spark, "warehouse"),
        _delay_files_path(data_dir),
    )


def warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    since: date = date(2025, 11, 8),
    min_delay: int = 5,
    n: int = 20,
) -> DataFrame:
    """Load all feeds, then query the warehouse in SQL for the top stops by total severe delay since a date."""
    warehouse_dir = new_temp_path(spark, "warehouse")
    loading.load_timetables(spark, _archives_path(data_dir), warehouse_dir)
    loading.load_delay_files(spark, _delay_files_path(data_dir), warehouse_dir)
    parameters = {"since": since, "min_delay": min_delay, "n": n}
    return loading.query_warehouse(spark, warehouse_dir, _WORST_STOPS_SQL, parameters)


def _archives_path(data_dir: str) -> str:
    return table_path(data_dir, "feed_archives")


def _delay_files_path(data_dir: str) -> str:
    return table_path(data_dir, "delay_files")

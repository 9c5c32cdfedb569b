"""Tests for reading tables and archive members written by third-party tools and publishers."""

import io
import math
import zipfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import deliveries, networks
from tests.support import assert_same_rows, select
from timepoint.errors import MissingColumnError
from timepoint.plans import feeds, live, punctuality


def write_delays(network_dir, values, name="delay_min"):
    event = (networks.DAY_ONE, "t", "s", "r", "08:00:00", "08:06:00")
    path = f"{networks.write_network(network_dir, delays=[event] * len(values))}/delays.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns("delay_min").append_column(name, values), path
    )
    return str(network_dir)


@pytest.mark.parametrize(
    ("values", "figures"),
    [
        (pa.array([2**40, 0], pa.int64()), (2, 2.0**39, 0.5, 0.5)),
        (pa.array([6, None], pa.int8()), (2, 6.0, 0.5, 0.0)),
        (pa.array([5.25, math.nan, 0.25, None], pa.float64()), (4, 2.75, 0.25, 0.0)),
        (pa.array([5.5, math.nan], pa.float32()), (2, 5.5, 0.5, 0.0)),
        (pa.array([Decimal("5.1"), Decimal("-0.1")]), (2, 2.5, 0.5, 0.5)),
    ],
)
def test_delay_values_are_preserved_across_numeric_types(
    spark, tmp_path, values, figures
):
    assert_same_rows(
        punctuality.delay_kpis(spark, write_delays(tmp_path, values)), [figures]
    )


def test_streaming_accepts_fractional_delays(spark, tmp_path):
    windows_df = live.stream_delay_windows(
        spark, write_delays(tmp_path, pa.array([5.5, math.nan]))
    )
    assert_same_rows(windows_df.drop("window_start"), [("r", 2, 5.5, 0.5)])


@pytest.mark.parametrize("query", [punctuality.delay_kpis, live.stream_delay_windows])
def test_missing_column_error_includes_column_name(spark, tmp_path, query):
    with pytest.raises(MissingColumnError, match="lacks the columns delay_min"):
        query(spark, write_delays(tmp_path, pa.array([9, 9]), name="minutes"))


def test_zip_scan_parses_each_member_with_its_own_header(spark, tmp_path):
    members = ["agency_id,agency.name\n007,City\n", "phone,agency_id\n,NA\n123\n", None]
    archives = [
        (
            n,
            "city",
            deliveries.make_timestamp(n),
            deliveries.make_feed_archive(agency=text),
        )
        for n, text in enumerate(members)
    ]
    records_df = feeds.gtfs_zip_scan(
        spark, networks.write_network(tmp_path, feed_archives=archives), "agency.txt"
    )
    assert records_df.columns == [
        "archive_id",
        "record_no",
        "agency_id",
        "phone",
        "agency.name",
    ]
    assert_same_rows(
        records_df,
        [
            (0, 1, "007", None, "City"),
            (1, 1, "NA", None, None),
            (1, 2, None, "123", None),
        ],
    )


def test_feed_member_profile_matches_python_reference(spark, data_dir):
    readable_ids = {
        row["archive_id"]
        for row in deliveries.read_archives(data_dir)
        if row["status"] != "unreadable"
    }
    expected = []
    for archive_id, feed, zip_bytes in select(
        data_dir, "SELECT archive_id, feed_name, zip_bytes FROM feed_archives"
    ):
        if archive_id not in readable_ids:
            continue
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        for member in {name for name in archive.namelist() if name.endswith(".txt")}:
            header, records = deliveries.parse_csv_records(
                archive.read(member).decode()
            )
            for index, column in enumerate(header):
                values = sorted(
                    record[index]
                    for record in records
                    if record[index:] and record[index] is not None
                )
                stats = (
                    len(records),
                    len(values),
                    len(set(values)),
                    *(values[:1] + values[-1:] or (None, None)),
                )
                expected.append((archive_id, feed, member, index + 1, column, *stats))
    assert_same_rows(feeds.feed_member_profile(spark, data_dir), expected)

"""Synthetic raw input files and a pure-Python reference parser for validating Spark ingestion."""

import csv
import io
import re
import zipfile
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

SAMPLE_FEED = {
    "stops.txt": (
        'stop_id,stop_name,stop_lat,stop_lon,platform\n007,"Mill, ""East""",52.5,13.4,2a\nNA,Pier,north,NaN,\n'
    ),
    "routes.txt": "route_type,route_id,route_short_name\n3,r1,010\nbus,r2,\n",
    "trips.txt": "route_id,service_id,trip_id\nr1,daily,1\nr1,daily,001\nr2,daily,2\n",
    "stop_times.txt": (
        "trip_id,arrival_time,departure_time,stop_id,stop_sequence\n"
        "1,08:00:00,08:00:00,007,1\n1,08:05:00,08:05:00,NA,2\n001,08:30:00,08:30:00,007,x\n2,soon\n"
    ),
    "calendar.txt": "service_id,monday,start_date,end_date\ndaily,1,20251101,20251131\n",
    "calendar_dates.txt": "service_id,date,exception_type\ndaily,20251103,2\n",
}
DELAY_HEADER = "service_date,trip_id,stop_id,route_id,planned_arrival,actual_arrival,delay_min,reason"

REQUIRED_COLUMNS = {
    "stops.txt": {"stop_id"},
    "routes.txt": {"route_id"},
    "trips.txt": {"trip_id", "route_id"},
    "stop_times.txt": {"trip_id", "stop_id", "arrival_time"},
}


def make_timestamp(hours):
    return datetime(2025, 10, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_feed_archive(compression=zipfile.ZIP_DEFLATED, folder="", **overrides):
    """Return ``SAMPLE_FEED`` as ZIP bytes. Each override sets the member with that name, or omits it if ``None``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for member, text in (
            SAMPLE_FEED | {f"{name}.txt": text for name, text in overrides.items()}
        ).items():
            if text is not None:
                archive.writestr(folder + member, text)
    return buffer.getvalue()


def make_delay_csv(*delays, day="2025-11-01"):
    return "\n".join(
        [
            DELAY_HEADER,
            *(f"{day},1,007,r1,08:00:00,,{delay},congestion" for delay in delays),
        ]
    )


def make_edge_case_archives():
    # Several of these archives are intentionally corrupt or invalid.
    archives = [
        ("north", 0, make_feed_archive()),
        (
            "north",
            5,
            make_feed_archive(
                calendar=None, stops="stop_lat,stop_id\n52.50,007\n,new\n"
            ),
        ),
        (
            "north",
            5,
            make_feed_archive(
                calendar=None,
                calendar_dates="",
                stop_times=SAMPLE_FEED["stop_times.txt"].replace("08:05", "08:06"),
            ),
        ),
        ("north", 9, make_feed_archive()[:200]),
        ("south", 0, make_feed_archive(zipfile.ZIP_BZIP2)),
        (
            "south",
            1,
            make_feed_archive(
                stop_times=SAMPLE_FEED["stop_times.txt"]
                + '\r\n\r\n"1",08:00:00,,"007",9,surplus\r\nghost,,,\n'
            ),
        ),
        (
            "south",
            2,
            make_feed_archive(
                trips='\N{BOM}"trip_id",route_id\r\n1,r2\r\n"two\r\nlines",\r\n',
                routes="route_id\n",
            ),
        ),
        (
            "bare",
            0,
            make_feed_archive(
                **{
                    name[:-4]: ",".join(sorted(columns))
                    for name, columns in REQUIRED_COLUMNS.items()
                }
            ),
        ),
        ("broken", 0, None),
        ("broken", 1, b"<html>not found</html>"),
        (
            "broken",
            2,
            make_feed_archive(zipfile.ZIP_STORED, agency="name\nTransit").replace(
                b"Transit", b"Tr4nsit"
            ),
        ),
        ("broken", 3, make_feed_archive(folder="export/")),
        ("broken", 4, make_feed_archive(trips=None, stops="name\n")),
        ("broken", 5, make_feed_archive(routes="", stops="stop_id\n1\n1\n")),
        ("broken", 6, make_feed_archive(stops="Stop_ID\n1\n")),
        ("broken", 7, make_feed_archive(stops='stop_id,stop_name\n"",Nameless\n')),
        ("broken", 8, make_feed_archive(trips='trip_id,route_id\n1,r1\n"1",r2\n')),
    ]
    return [
        (archive_id, feed, make_timestamp(hours), zip_bytes)
        for archive_id, (feed, hours, zip_bytes) in enumerate(archives)
    ]


def make_edge_case_delay_files():
    # Several of these files are intentionally malformed.
    texts = [
        None,
        "",
        "\n\r\n",
        DELAY_HEADER,
        make_delay_csv(
            7,
            7,
            -2,
            "3.0",
            "",
            '"2,5"',
            "2,5",
            "late",
            " 3",
            "+3",
            "3.00",
            "1234567890",
            "-0",
            "٣",
        ),
        make_delay_csv(7, 7, -2),
        make_delay_csv(7, 7, -2),
        *(
            make_delay_csv(1, day=day)
            for day in (
                "",
                "2025-02-30",
                "2025-1-01",
                "0000-01-01",
                "2024-02-29",
                "2025-11-01 ",
            )
        ),
        *(
            make_delay_csv(1, day=day)
            for day in ("0001-01-01", "1582-10-10", "9999-12-31")
        ),
        make_delay_csv(1, 2).replace("delay_min", "minutes"),
        make_delay_csv(1, 2)[:-20],
        make_delay_csv(4) + '\n2025-11-01,1,007,r1,,,9,"never closed\nand, so on',
        "\N{BOM}\r\nreason,note,delay_min,actual_arrival,planned_arrival,stop_id,trip_id,service_date\r\n"
        '"said ""late"",\r\ntwice",x,12,n/a,25:00:00,NA,001,2025-11-02\r\n\r\n'
        '5" of snow,,6,"",,007, 1 ,\r\n \r\n""\r\n',
    ]
    feeds = ["north"] * (len(texts) - 1) + ["south"]
    files = [
        (file_id, feed, make_timestamp(file_id), text)
        for file_id, (feed, text) in enumerate(zip(feeds, texts))
    ]
    return [*files, (99, "unlisted", make_timestamp(0), make_delay_csv(7, 7, -2))]


def parse_csv_records(text):
    """Parse CSV text into a header and data records, converting empty fields to ``None``."""
    reader = csv.reader(io.StringIO((text or "").removeprefix("\N{BOM}"), newline=""))
    header, *records = [
        [field or None for field in record] for record in reader if record
    ] or [[]]
    return header, records


def read_archives(data_dir):
    """Read the feed archives, adding ``status``, ``is_current`` and ``tables`` (a list of row dicts per member)."""
    archives = pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist()
    for archive in archives:
        archive["status"], archive["tables"] = _parse_archive(archive["zip_bytes"])
    archives.sort(key=lambda archive: (archive["fetched_at"], archive["archive_id"]))
    latest_valid_by_feed = {
        archive["feed_name"]: archive
        for archive in archives
        if archive["status"] == "ok"
    }
    for archive in archives:
        archive["is_current"] = (
            latest_valid_by_feed.get(archive["feed_name"]) is archive
        )
    return archives


def _parse_archive(zip_bytes):
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            members = {
                name: parse_csv_records(archive.read(name).decode())
                for name in archive.namelist()
            }
    except zipfile.BadZipFile:
        return "unreadable", {}
    tables = {
        name: [dict(zip(header, record)) for record in records]
        for name, (header, records) in members.items()
    }
    if not REQUIRED_COLUMNS.keys() <= members.keys():
        return "missing_member", tables
    if any(
        not columns <= set(members[name][0])
        for name, columns in REQUIRED_COLUMNS.items()
    ):
        return "missing_column", tables
    id_columns = [
        [row.get(f"{entity}_id") for row in tables[f"{entity}s.txt"]]
        for entity in ("stop", "route", "trip")
    ]
    return (
        "bad_id"
        if any(None in ids or len(set(ids)) < len(ids) for ids in id_columns)
        else "ok"
    ), tables


def read_delay_files(files):
    """Parse raw delay files into valid events and rejected records."""
    events, rejects = [], []
    for file_id, feed_name, _, text in files:
        header, records = parse_csv_records(text)
        for record_no, record in enumerate(records, start=1):
            row = dict(zip(header, record))
            if rejection_reason := _get_rejection_reason(header, record, row):
                rejects.append((file_id, record_no, feed_name, rejection_reason))
                continue
            row["service_date"] = row["service_date"] and date.fromisoformat(
                row["service_date"]
            )
            row["delay_min"] = row["delay_min"] and int(float(row["delay_min"]))
            events.append(
                (file_id, record_no, feed_name, *map(row.get, DELAY_HEADER.split(",")))
            )
    return events, rejects


def load_raw_delay_files(data_dir):
    return [
        tuple(file.values())
        for file in pq.read_table(f"{data_dir}/delay_files.parquet").to_pylist()
    ]


def _get_rejection_reason(header, record, row):
    if not set(DELAY_HEADER.split(",")) <= {*header, "route_id"}:
        return "bad_header"
    if len(record) != len(header):
        return "field_count"
    try:
        if (
            row["service_date"]
            and date.fromisoformat(row["service_date"]).isoformat()
            != row["service_date"]
        ):
            return "bad_date"
    except ValueError:
        return "bad_date"
    if row["delay_min"] and not re.fullmatch(
        r"-?\d{1,9}(\.0)?", row["delay_min"], re.ASCII
    ):
        return "bad_delay"
    return None

"""Tests for archive and delay file ingestion, using Python's ZIP and CSV readers as the reference."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tests import deliveries
from tests.support import assert_same_rows
from timepoint.plans import feeds
from timepoint.sources import schemas
from timepoint.sources.archives import scan_member
from timepoint.sources.csv_text import split_into_blocks, parse_blocks
from timepoint.sources.deliveries import read_archives, read_delay_files
from timepoint.sources.unzip import unpack_archives


def generate_random_csv_texts():
    # Randomly mix text with CSV special characters, so most of these inputs are intentionally malformed.
    rng = random.Random(3)
    tokens = ["x", "é", "𝔘", " ", ",", ",", '"', ',"y",', "\n", "\n", "\r\n", "\\"]
    texts = (
        "b,a,c\n" + "".join(rng.choices(tokens, k=rng.randrange(200)))
        for _ in range(1500)
    )
    return [text for text in texts if '""' not in text] + [
        'b,a,c\n"say ""hi""","""",""\n'
    ]


def get_expected_fields(texts):
    return [
        (file_no, record_no, len(record), *(record + [None] * 3)[:3])
        for file_no, text in enumerate(texts)
        for record_no, record in enumerate(
            deliveries.parse_csv_records(text)[1], start=1
        )
    ]


def parse_fields(blocks):
    return parse_blocks(blocks, ["a", "b", "c"]).select(
        "number", "record_no", "n_fields", "b", "a", "c"
    )


@pytest.mark.parametrize("records_per_block", [1, 3, 5000])
def test_csv_parsing_is_independent_of_block_size(spark, records_per_block):
    texts = generate_random_csv_texts()
    files = spark.createDataFrame(enumerate(texts), "number int, content string")
    assert_same_rows(
        parse_fields(split_into_blocks(files, "content", records_per_block)),
        get_expected_fields(texts),
    )


@pytest.mark.parametrize("block_chars", [1, 7, 2**18])
def test_archive_member_parsing_is_independent_of_block_size(spark, block_chars):
    texts = generate_random_csv_texts()
    archives = spark.createDataFrame(
        enumerate(deliveries.make_feed_archive(notes=text) for text in texts),
        "number int, zip_bytes binary",
    )
    blocks = unpack_archives(archives, ["notes.txt"], block_chars=block_chars).filter(
        col("member").isNotNull()
    )
    assert_same_rows(parse_fields(blocks), get_expected_fields(texts))


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a "quoted" line,\n' * 100_000
    files = spark.createDataFrame(
        [('a,b\n"' + field.replace('"', '""') + '",end\n',)], "content string"
    )
    assert_same_rows(
        parse_blocks(split_into_blocks(files, "content"), ["a", "b"]).select("a", "b"),
        [(field, "end")],
    )


def test_zip_scan(spark, data_dir):
    def parse_unsigned_int(text):
        return (
            int(text)
            if text and text.isascii() and text.isdigit() and len(text) < 10
            else None
        )

    expected = [
        (
            archive["archive_id"],
            record_no,
            row.get("trip_id"),
            row.get("stop_id"),
            parse_unsigned_int(row.get("stop_sequence")),
            row.get("arrival_time"),
            row.get("departure_time"),
        )
        for archive in deliveries.read_archives(data_dir)
        for record_no, row in enumerate(
            archive["tables"].get("stop_times.txt", []), start=1
        )
    ]
    assert_same_rows(feeds.gtfs_zip_scan(spark, data_dir), expected)


def test_scans_arbitrary_archive_member(spark, tmp_path):
    (tmp_path / "city.zip").write_bytes(
        deliveries.make_feed_archive(fares="price,fare_id\n2.50,single\nfree,child\n")
    )
    fares = scan_member(
        read_archives(spark, str(tmp_path)),
        "fares.txt",
        schemas.schema(fare_id=schemas.TEXT, price=schemas.DOUBLE),
    )
    assert_same_rows(fares.drop("archive_id"), [(1, "single", 2.5), (2, "child", None)])


def test_archive_validation(spark, data_dir):
    rows = feeds.feed_archive_validation(spark, data_dir).collect()
    expected = [
        (a["archive_id"], a["feed_name"], a["status"], a["is_current"])
        for a in deliveries.read_archives(data_dir)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.status for row in rows} == {
        "ok",
        "unreadable",
        "missing_member",
        "missing_column",
        "bad_id",
    }
    assert all(bool(row.detail) == (row.status != "ok") for row in rows)


def test_version_diff(spark, data_dir):
    def index_entities(tables):
        calls_by_trip = defaultdict(set)
        for row in tables["stop_times.txt"]:
            calls_by_trip[row.get("trip_id")].add(
                (row.get("stop_id"), row.get("arrival_time"))
            )
        compared_fields = {
            "stop": ("stop_name", "stop_lat", "stop_lon"),
            "route": ("route_short_name", "route_long_name", "route_type"),
            "trip": ("route_id", "service_id"),
        }
        return {
            (entity, row[f"{entity}_id"]): (
                *map(row.get, fields),
                entity == "trip" and calls_by_trip[row["trip_id"]],
            )
            for entity, fields in compared_fields.items()
            for row in tables[f"{entity}s.txt"]
        }

    valid_archives = [
        archive
        for archive in deliveries.read_archives(data_dir)
        if archive["status"] == "ok"
    ]
    expected = []
    for older, newer in pairwise(
        sorted(valid_archives, key=lambda archive: archive["feed_name"])
    ):
        before = index_entities(older["tables"])
        after = index_entities(newer["tables"])
        for key in before.keys() | after.keys():
            if older["feed_name"] == newer["feed_name"] and before.get(
                key
            ) != after.get(key):
                change_type = (
                    "added"
                    if key not in before
                    else "removed" if key not in after else "changed"
                )
                expected.append(
                    (
                        newer["feed_name"],
                        newer["archive_id"],
                        older["archive_id"],
                        *key,
                        change_type,
                    )
                )
    assert {row[-1] for row in expected} == {"added", "removed", "changed"}
    assert_same_rows(feeds.feed_version_diff(spark, data_dir), expected)


def test_every_delay_record_is_either_loaded_or_rejected(spark, data_dir):
    events, rejects = deliveries.read_delay_files(
        deliveries.load_raw_delay_files(data_dir)
    )
    assert_same_rows(feeds.delay_events_ingest(spark, data_dir), events)
    quarantined = feeds.delay_file_rejects(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in quarantined], rejects)
    assert all(row.raw_record for row in quarantined)


def test_feed_name_is_derived_from_path(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "süd west").mkdir(parents=True)
    for path in ("city.v2.zip", "süd west/monday.zip", "süd west/tuesday.zip"):
        (input_dir / path).write_bytes(deliveries.make_feed_archive())
    (input_dir / "süd west" / "monday.csv").write_text(deliveries.make_delay_csv(1))

    archives = read_archives(spark, str(input_dir)).collect()
    assert Counter(row.feed_name for row in archives) == {"city.v2": 1, "süd west": 2}
    assert len({row.archive_id for row in archives}) == 3
    assert (
        read_archives(spark, str(input_dir / "city.v2.zip")).first().feed_name
        == "city.v2"
    )
    assert_same_rows(
        read_delay_files(spark, f"{input_dir}/").select("feed_name", "csv_text"),
        [("süd west", deliveries.make_delay_csv(1))],
    )

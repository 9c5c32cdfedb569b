"""Read GTFS archive members as DataFrames and validate archives before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from timepoint.errors import TimepointError
from timepoint.functions.text import parse_compact_date, parse_count, parse_decimal
from timepoint.operators.ranking import top_n_rows
from timepoint.operators.reshape import with_membership_flag, union_tables
from timepoint.sources import schemas
from timepoint.sources.csv_text import header_names, parse_blocks, record_fields
from timepoint.sources.scratch import materialize, new_temp_path
from timepoint.sources.unzip import unpack_archives

# Required archive members and the columns that each header must contain.
REQUIRED_COLUMNS = {
    "stops.txt": ["stop_id"],
    "routes.txt": ["route_id"],
    "trips.txt": ["trip_id", "route_id"],
    "stop_times.txt": ["trip_id", "stop_id", "arrival_time"],
}
ID_COLUMNS = {"stops.txt": "stop_id", "routes.txt": "route_id", "trips.txt": "trip_id"}
TABLE_MEMBERS = {table: f"{table}.txt" for table in schemas.TIMETABLE}

# Validation error statuses, most severe first.
ERROR_STATUSES = ("unreadable", "missing_member", "missing_column", "bad_id")

_MAX_COLUMNS = 1000
_ARCHIVE_COLUMNS = ("archive_id", "feed_name", "fetched_at", "checksum")
_SOURCE_COLUMN_NAMES = {"exception_date": "date"}
_PARSERS = {
    schemas.INT: parse_count,
    schemas.DOUBLE: parse_decimal,
    schemas.DATE: parse_compact_date,
}

# Small row groups allow parallel reads of the blocks that a single task unpacked from a very large archive.
_ROW_GROUP_BYTES = 2**20


def scan_member(
    archives: DataFrame, member: str, schema: StructType | None = None
) -> DataFrame:
    """Read one member from every readable archive, with ``archive_id`` and ``record_no`` as the leading columns.

    Timetable members default to their declared schema. Without a ``schema``, any other member is read as string
    columns named by its headers.
    """
    schema = schema or schemas.TIMETABLE.get(member.removesuffix(".txt"))
    blocks = _read_member_blocks(archives.select("archive_id", "zip_bytes"), [member])
    if schema:
        return parse_typed_records(blocks, schema).select(
            "archive_id", "record_no", *schema.names
        )

    blocks = materialize(blocks)
    headers = (
        blocks.filter(col("first_record_no") == 0)
        .select(posexplode(header_names()))
        .dropna()
    )
    names = [
        row.col
        for row in headers.groupBy("col")
        .min("pos")
        .orderBy("min(pos)", "col")
        .take(_MAX_COLUMNS + 1)
    ]
    if len(names) > _MAX_COLUMNS:
        raise TimepointError(
            f"the headers of {member} name over {_MAX_COLUMNS} columns; choose some with a schema"
        )
    fields = (try_element_at("extra_columns", lit(name)).alias(name) for name in names)
    return parse_blocks(blocks, []).select("archive_id", "record_no", *fields)


def profile_members(archives: DataFrame) -> DataFrame:
    """Profile each column of every text member: record, non-null and distinct counts, and min and max values."""
    member_keys = ["archive_id", "feed_name", "member"]
    blocks = materialize(
        _read_member_blocks(
            archives.select("archive_id", "feed_name", "zip_bytes"), None
        )
    )
    header_blocks = blocks.filter((col("first_record_no") == 0) & (col("header") != ""))
    headers = header_blocks.select(*member_keys, posexplode(header_names()))
    fields = F.slice(
        concat(record_fields(), array_repeat(lit(None), col("width"))), 1, col("width")
    )
    column_stats = (
        parse_blocks(blocks.withColumn("width", size(header_names())), [])
        .select(*member_keys, posexplode(fields).alias("pos", "value"))
        .groupBy(*member_keys, "pos", "value")
        .count()
        .groupBy(*member_keys, "pos")
        .agg(
            F.sum("count").alias("n_records"),
            F.sum(when(isnotnull("value"), col("count"))).alias("n_filled"),
            count("value").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return (
        headers.join(column_stats, [*member_keys, "pos"], "left")
        .fillna(0, ["n_records", "n_filled", "n_distinct"])
        .withColumn("pos", col("pos") + 1)
        .withColumnsRenamed(
            {"member": "member_name", "pos": "column_no", "col": "column_name"}
        )
    )


def _read_member_blocks(
    archives: DataFrame, members: Sequence[str] | None
) -> DataFrame:
    blocks = (
        unpack_archives(archives, members)
        .filter(col("member").isNotNull())
        .drop("fault", "members")
    )
    return blocks.repartition("archive_id", "first_record_no")


def parse_typed_records(blocks: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV blocks into the column types of ``schema``. Invalid numbers and dates become null."""
    source_names = {
        field.name: _SOURCE_COLUMN_NAMES.get(field.name, field.name) for field in schema
    }
    typed_columns = {
        field.name: _PARSERS[field.dataType](col(source_names[field.name]))
        for field in schema
        if field.dataType != schemas.TEXT
    }
    return parse_blocks(blocks, list(source_names.values())).withColumns(typed_columns)


class UnpackedArchives:
    """Archives unpacked once into the checkpoint directory and reused across validation and load passes."""

    def __init__(
        self,
        archives: DataFrame,
        members: Sequence[str] = tuple(REQUIRED_COLUMNS),
        headers_only: Sequence[str] = (),
    ):
        spark = archives.sparkSession
        with_checksum = archives.withColumn("checksum", sha2("zip_bytes", 256))
        unpacked = unpack_archives(
            with_checksum.select(*_ARCHIVE_COLUMNS, "zip_bytes"), members, headers_only
        )
        temp_path = new_temp_path(spark, "unpacked")
        unpacked.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
            "member"
        ).parquet(temp_path)
        self._pieces = spark.read.schema(unpacked.schema).parquet(temp_path)

    def listing(self) -> DataFrame:
        """Return one row per archive with its ``members``, or the error in ``fault`` if it is unreadable."""
        return self._pieces.filter(col("member").isNull()).select(
            *_ARCHIVE_COLUMNS, "members", "fault"
        )

    def blocks(self, *members: str) -> DataFrame:
        """Return the CSV blocks of the given members."""
        member_blocks = self._pieces.filter(col("member").isin(*members))
        return member_blocks.select(
            "archive_id", "feed_name", "member", "header", "first_record_no", "text"
        )

    def validate(self) -> DataFrame:
        """Return each archive's ``status`` and ``detail``; ``is_current`` flags the latest valid archive per feed."""
        errors = union_tables(
            [
                self._unreadable(),
                self._missing_members(),
                self._missing_columns(),
                self._bad_ids(),
            ]
        )
        most_severe = errors.groupBy("archive_id").agg(
            F.min(struct("gravity", "status", "detail")).alias("gravest")
        )
        validated = materialize(
            self.listing()
            .join(most_severe, "archive_id", "left")
            .select(
                *_ARCHIVE_COLUMNS,
                "members",
                coalesce("gravest.status", lit("ok")).alias("status"),
                "gravest.detail",
            )
        )
        latest_first = [desc("fetched_at"), desc("archive_id")]
        latest_valid = top_n_rows(
            validated.filter(col("status") == "ok"), 1, latest_first, ["feed_name"]
        )
        return with_membership_flag(
            validated, latest_valid.select("archive_id"), "is_current"
        )

    def _unreadable(self) -> DataFrame:
        return _build_error_rows(
            "unreadable", self.listing().filter(col("fault").isNotNull()), col("fault")
        )

    def _missing_members(self) -> DataFrame:
        missing = array_except(lit(list(REQUIRED_COLUMNS)), "members")
        detail = concat(lit("the archive lacks "), array_join(missing, ", "))
        return _build_error_rows(
            "missing_member", self.listing().filter(size(missing) > 0), detail
        )

    def _missing_columns(self) -> DataFrame:
        required = _lookup_by_member(
            {member: lit(columns) for member, columns in REQUIRED_COLUMNS.items()}
        )
        missing = array_except(required, header_names())
        headers = self.blocks(*REQUIRED_COLUMNS).filter(col("first_record_no") == 0)
        detail = concat("member", lit(" lacks "), array_join(missing, ", "))
        return _build_error_rows(
            "missing_column", headers.filter(size(missing) > 0), detail
        )

    def _bad_ids(self) -> DataFrame:
        primary_key = _lookup_by_member(
            {member: col(column) for member, column in ID_COLUMNS.items()}
        )
        id_counts = (
            parse_blocks(self.blocks(*ID_COLUMNS), list(ID_COLUMNS.values()))
            .groupBy("archive_id", "member", primary_key.alias("id"))
            .count()
        )
        message = coalesce(
            concat(lit(" repeats the id "), "id"), lit(" has an empty id")
        )
        return _build_error_rows(
            "bad_id",
            id_counts.filter(col("id").isNull() | (col("count") > 1)),
            concat("member", message),
        )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Validate archives without loading them. Only the header of the largest member, ``stop_times.txt``, is needed."""
    return UnpackedArchives(archives, headers_only=["stop_times.txt"]).validate()


def _lookup_by_member(values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("member") == member, value) for member, value in values.items())
    )


def _build_error_rows(status: str, df: DataFrame, detail: Column) -> DataFrame:
    severity_rank = lit(ERROR_STATUSES.index(status)).alias("gravity")
    return df.select(
        "archive_id", severity_rank, lit(status).alias("status"), detail.alias("detail")
    )

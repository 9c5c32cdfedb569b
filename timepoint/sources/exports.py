"""Read and write CSV exports with headers, for reporting tools and downstream jobs.

An export is the directory ``<output_dir>/<name>``. Reading its part files in name order preserves the sort order.
All values round-trip, except that empty strings are read back as null.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    length,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from timepoint.errors import MissingColumnError, MissingInputError, OutputConflictError
from timepoint.sources import schemas
from timepoint.sources.files import StoragePath
from timepoint.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-\d+-.*\.csv|_SUCCESS)(\.crc)?|_temporary")

log = logging.getLogger(__name__)


def write_export(df: DataFrame, output_dir: str, name: str) -> None:
    """Write ``df`` as CSV, overwriting any export of that name. Fail if the directory contains unrelated files."""
    target = StoragePath(df.sparkSession, output_dir) / name
    unexpected_files = [
        child
        for child in target.children()
        if not _EXPORT_FILE_PATTERN.fullmatch(child)
    ]
    if unexpected_files:
        raise OutputConflictError(
            f"{target} is not an earlier export: it holds '{unexpected_files[0]}'"
        )
    df.write.options(**_CSV_OPTIONS, emptyValue="", lineSep="\n").mode("overwrite").csv(
        str(target)
    )
    log.info("exported %s", target)


def has_export(spark: SparkSession, output_dir: str, name: str) -> bool:
    """Return whether the export exists and its write completed."""
    children = (StoragePath(spark, output_dir) / name).children()
    return "_temporary" not in children and any(
        child.endswith(".csv") for child in children
    )


def read_export(
    spark: SparkSession, output_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export, matching columns by name and casting to ``schema`` (by default, its declared schema).

    Falls back to a single ``<name>.csv`` file, as written by other tools.
    """
    schema = schema or schemas.EXPORTS[name]
    source = StoragePath(spark, output_dir) / (
        name if has_export(spark, output_dir, name) else f"{name}.csv"
    )
    if not source.exists():
        raise MissingInputError(f"there is no finished export '{name}' in {output_dir}")
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(str(source))
    missing = [column for column in schema.names if column not in raw_df.columns]
    if missing:
        raise MissingColumnError(f"the export {source}", missing)
    return raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))


def read_numbered_export(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read an export with a leading ``row_no`` column that numbers the records across all part files.

    Each file is read in order by one task, so its generated IDs are consecutive. They are materialized because
    another read could partition the files differently. One offset per file then converts them to global row numbers.
    """
    records = read_export(spark, output_dir, name)
    indexed = materialize(
        records.withColumns(
            {"file": input_file_name(), "id": monotonically_increasing_id()}
        )
    )
    file_order_window = Window.orderBy(length("file"), "file")
    file_offsets = (
        indexed.groupBy("file")
        .agg(count("*").alias("n_records"), F.max("id").alias("last_id"))
        .select(
            "file",
            (F.sum("n_records").over(file_order_window) - col("last_id")).alias(
                "shift"
            ),
        )
    )
    row_no = (col("id") + col("shift")).alias("row_no")
    return indexed.join(materialize(file_offsets), "file").select(
        row_no, *records.columns
    )

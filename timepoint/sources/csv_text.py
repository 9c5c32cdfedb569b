"""Parse CSV files stored in a string column, each with its own header.

Spark's CSV reader applies one header to all files and does not number records, so this module uses string
functions instead. Files are split into *blocks* of complete records. Each block has the file's ``header`` line,
its ``text`` and its ``first_record_no``, where the header is record 0. Blocks are independent, so a very large
file can be parsed in parallel.

Fields are comma-separated and may be quoted, with embedded quotes escaped by doubling. Lines end in LF or CRLF. A
leading byte-order mark and empty lines are ignored. Empty fields become null, and whitespace is not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from timepoint.functions import with_pushdown_barrier
from timepoint.functions.text import blank_as_null

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields. A quote opens a quoted field
# only at the start of a field, and an unterminated quoted field extends to the end of the text.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
RECORD_PATTERN = (
    rf'(?:[^"\r\n]+|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|"|\r(?=[^\n]))++'
)
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*)'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_TYPICAL_RECORD_BYTES = 50


def split_into_blocks(
    files: DataFrame, text_column: str, records_per_block: int = 5000
) -> DataFrame:
    """Split ``text_column`` into one row per block. A small file yields one block, and null content yields none."""
    content = col(text_column)
    block_pattern = rf"(?:{RECORD_PATTERN}(?:\r?\n)*+){{1,{records_per_block}}}+"
    is_small = octet_length(content) <= records_per_block * _TYPICAL_RECORD_BYTES
    blocks = when(is_small, array(content)).otherwise(
        regexp_extract_all(content, lit(block_pattern), 0)
    )
    without_bom = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return (
        files.withColumn(text_column, with_pushdown_barrier(without_bom))
        .withColumn(
            "header", with_pushdown_barrier(regexp_extract(content, RECORD_PATTERN, 0))
        )
        .select(
            *files.drop(text_column).columns,
            "header",
            posexplode(blocks).alias("block_no", "text"),
        )
        .withColumn("first_record_no", col("block_no").cast("long") * records_per_block)
        .drop("block_no")
    )


def header_names() -> Column:
    """Return the column names in a block's header as an array."""
    return transform(_split_fields(col("header")), _unquote)


def parse_blocks(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record, with the block's passthrough columns and the requested ``columns`` as strings.

    Columns missing from the header or from a short record are null. Each row also includes ``record_no``,
    ``raw_record``, ``n_fields`` and an ``extra_columns`` map of the remaining fields; Spark prunes any that the
    caller does not use.
    """
    names, fields = col("names"), col("_fields")
    requested = lit(list(columns)).cast("array<string>")
    passthrough_columns = [
        name
        for name in blocks.columns
        if name not in ("header", "first_record_no", "text")
    ]

    def get_indices(column_names: Column) -> Column:
        return transform(
            column_names, lambda name: (array_position(names, name) - 1).cast("int")
        )

    records = regexp_extract_all("text", lit(RECORD_PATTERN), 0)
    extra_values = transform(
        "_extra_positions", lambda position: _unquote(get(fields, position))
    )
    return (
        blocks.withColumn("names", header_names())
        .withColumn("_extra_names", array_except(array_compact(names), requested))
        .withColumns(
            {
                "_positions": get_indices(requested),
                "_extra_positions": get_indices(col("_extra_names")),
            }
        )
        .select("*", posexplode(records).alias("_offset", "raw_record"))
        .withColumn("record_no", col("first_record_no") + col("_offset"))
        .filter(col("record_no") > 0)
        .withColumn("_fields", with_pushdown_barrier(_split_fields(col("raw_record"))))
        .select(
            *passthrough_columns,
            "record_no",
            "raw_record",
            size(fields).alias("n_fields"),
            *(
                _unquote(get(fields, get("_positions", index))).alias(name)
                for index, name in enumerate(columns)
            ),
            map_from_arrays("_extra_names", extra_values).alias("extra_columns"),
        )
    )


def record_fields() -> Column:
    """Return all fields of a :func:`parse_blocks` record as an array, in their original order."""
    return transform(_split_fields(col("raw_record")), _unquote)


def _split_fields(record: Column) -> Column:
    quote_aware = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1"),
        lit('""'),
        lit('"'),
    )
    return blank_as_null(when(field.startswith('"'), unquoted).otherwise(field))

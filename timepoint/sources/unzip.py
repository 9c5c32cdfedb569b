"""ZIP extraction on the executors, the only step here that Spark does not support natively.

Decompressing a member is not splittable, so the task that handles an archive does nothing else. It streams the text
out in the block format of :mod:`timepoint.sources.csv_text`, and parsing is then distributed across the cluster.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from timepoint.operators.reshape import repartition_for_fanout
from timepoint.sources import schemas
from timepoint.sources.csv_text import RECORD_PATTERN
from timepoint.workers import register_pickle_by_value

register_pickle_by_value(__name__)

_RECORD_REGEX = re.compile(RECORD_PATTERN)
_CHARS_PER_BATCH = 8 * 2**20
# An archive is fully validated before any output is emitted. Up to this total size its members are buffered in memory
# during validation; above it they are decompressed a second time instead.
_MAX_BUFFERED_BYTES = 128 * 2**20
_UNPACKED_SCHEMA = pa.schema(
    {
        "fault": pa.string(),
        "members": pa.list_(pa.string()),
        "member": pa.string(),
        "header": pa.string(),
        "first_record_no": pa.int64(),
        "text": pa.string(),
    }
)


def unpack_archives(
    archives: DataFrame,
    members: Sequence[str] | None,
    headers_only: Sequence[str] = (),
    block_chars: int = 2**18,
) -> DataFrame:
    """Expand ``zip_bytes`` into text blocks for ``members`` (matched by full name), or for all .txt members if None.

    Every archive also produces one listing row with a null ``member``. It holds either the ``members`` that were found
    or, if any part of the archive fails to decompress, an error in ``fault``; a corrupt archive produces no blocks.
    Members listed in ``headers_only`` produce a single block without text.
    """

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, output_rows, n_chars = [], [], 0
            for source_index, zip_bytes in enumerate(batch["zip_bytes"]):
                for output_row in _pieces(
                    zip_bytes.as_py(), members, headers_only, block_chars
                ):
                    source_indices.append(source_index)
                    output_rows.append(output_row)
                    n_chars += len(output_row.get("text", ""))
                    if n_chars >= _CHARS_PER_BATCH:
                        yield _build_record_batch(batch, source_indices, output_rows)
                        source_indices, output_rows, n_chars = [], [], 0
            if output_rows:
                yield _build_record_batch(batch, source_indices, output_rows)

    output_schema = schemas.schema(
        archives.drop("zip_bytes").schema,
        fault=schemas.TEXT,
        members=schemas.TEXT_ARRAY,
        member=schemas.TEXT,
        header=schemas.TEXT,
        first_record_no=schemas.LONG,
        text=schemas.TEXT,
    )
    return repartition_for_fanout(
        archives, *archives.drop("zip_bytes").columns
    ).mapInArrow(unpack_batches, output_schema)


def _build_record_batch(
    archives: pa.RecordBatch, source_indices: list[int], output_rows: list[dict]
) -> pa.RecordBatch:
    metadata = archives.drop_columns("zip_bytes").take(source_indices)
    unpacked = pa.RecordBatch.from_pylist(output_rows, _UNPACKED_SCHEMA)
    return pa.record_batch(
        metadata.columns + unpacked.columns,
        metadata.schema.names + _UNPACKED_SCHEMA.names,
    )


def _pieces(
    zip_bytes: bytes | None,
    members: Sequence[str] | None,
    headers_only: Sequence[str],
    block_chars: int,
) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        names = set(archive.namelist())
        matched_names = sorted(
            name
            for name in names
            if (name.endswith(".txt") if members is None else name in members)
        )
        fits_in_memory = (
            sum(archive.getinfo(name).file_size for name in matched_names)
            <= _MAX_BUFFERED_BYTES
        )
        buffers = {
            name: io.BytesIO(archive.read(name))
            for name in matched_names
            if fits_in_memory
        }
        for name in sorted(names - buffers.keys()):
            with archive.open(name) as member_file:
                while member_file.read(2**20):
                    pass
    except MemoryError:
        raise
    except Exception as error:
        # Catch broadly: each decompressor raises its own exception types on corrupt input.
        yield {"fault": f"does not unpack: {error!r}"}
        return
    yield {"members": matched_names}
    for member in matched_names:
        decompressed = buffers.get(member) or archive.open(member)
        with io.TextIOWrapper(
            decompressed, "utf-8-sig", errors="replace", newline=""
        ) as stream:
            for header, first_record_no, text in _iter_text_blocks(stream, block_chars):
                block = {
                    "member": member,
                    "header": header,
                    "first_record_no": first_record_no,
                }
                if member in headers_only:
                    yield block
                    break
                yield {**block, "text": text}


def _iter_text_blocks(
    stream: io.TextIOBase, block_chars: int
) -> Iterator[tuple[str, int, str]]:
    """Split text at record boundaries. The last record read may be incomplete, so it carries over to the next block."""
    header, record_no, text = "", 0, stream.read(block_chars)
    while chunk := stream.read(max(block_chars, len(text) // 2)):
        record_offsets = [record.start() for record in _RECORD_REGEX.finditer(text)]
        if len(record_offsets) > 1:
            header = header or _get_first_record(text)
            yield header, record_no, text[: record_offsets[-1]]
            record_no, text = (
                record_no + len(record_offsets) - 1,
                text[record_offsets[-1] :],
            )
        text += chunk
    yield header or _get_first_record(text), record_no, text


def _get_first_record(text: str) -> str:
    record = _RECORD_REGEX.search(text)
    return record[0] if record else ""

"""Text processing helpers for Spark tasks: size-bounded batching and word tokenization."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from timepoint.llm.arrays import blocks, mix64, lengths_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BLOCK_BYTES = 2 << 20

_SMALL_BUFFER_SETTINGS = {
    # Batches sent to Python are copied several times, so Spark's 64 MB default uses hundreds of megabytes per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": BLOCK_BYTES,
    # Vectored reads retain a buffer the size of a row group per thread, whereas regular reads work in small chunks.
    "parquet.hadoop.vectored.io.enabled": False,
    "parquet.read.allocation.size": 1 << 18,
    # Codecs retain buffers sized to their largest page, and by default page size is only checked every 100-10,000 rows.
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}

T = TypeVar("T")
# Maps a block of texts to one sequence of values for each output column.
Annotator = Callable[[pa.Array], Mapping[str, object]]


def text_or_empty() -> Column:
    """Return the ``text`` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def use_small_buffers(spark: SparkSession) -> None:
    """Reduce Parquet I/O buffer and Arrow batch sizes, without overriding existing session settings.

    These buffers are off-heap, so Spark does not limit them, and executors retain them after a task finishes.
    """
    for name, value in _SMALL_BUFFER_SETTINGS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def release_memory_after(batches: Iterator[T]) -> Iterator[T]:
    """Yield all batches, then release unused memory."""
    yield from batches
    release_memory()


def annotate(
    docs: DataFrame,
    annotator_factory: Callable[[], Annotator],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed from each document's full text. Only the text is sent to Python.

    ``annotator_factory`` is called once per task. Its annotator receives about ``block_bytes`` of text per call.
    """
    use_small_buffers(docs.sparkSession)
    schema = DataType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for texts in release_memory_after(batches):
            for block in blocks(pc.binary_length(texts).to_numpy(), block_bytes):
                values = annotator(texts[block])
                arrays = [pa.array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result = arrow_udf(annotate_batches, schema)(text_or_empty())
    return docs.withColumns({name: result[name] for name in schema.names})


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts, so that per-word work runs only once, on ``distinct``.

    Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> TokenizedTexts:
        """Build from one list of words per text, dropping empty strings."""
        strings = word_lists.flatten()
        is_non_empty = pc.binary_length(strings).to_numpy() > 0
        encoded = strings.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace, which is equivalent to matching ``WORD_PATTERN``."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def normalised(
        cls, texts: pa.Array, char_class: str = r"\pL\pM\pN"
    ) -> TokenizedTexts:
        """Split texts into lowercase runs of characters in ``char_class``."""
        words = cls.between_spaces(texts)
        return words.replaced_by(
            pc.split_pattern_regex(pc.utf8_lower(words.distinct), f"[^{char_class}]+")
        )

    def replaced_by(self, replacements: pa.ListArray) -> TokenizedTexts:
        """Return a copy with each distinct word replaced by its list of words in ``replacements``."""
        parts = TokenizedTexts.of_lists(replacements)
        n_parts = parts.lengths[self.codes]
        codes = parts.codes[concat_ranges(parts.offsets[self.codes], n_parts)]
        return TokenizedTexts(
            parts.distinct, codes, lengths_to_offsets(n_parts)[self.offsets]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, text_idx: int) -> np.ndarray:
        return self.codes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings as a flat array, along with per-string offsets."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
    )[0].as_py()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def stem_hashes(
    strings: pa.Array, prefix_lengths: tuple[int | None, ...]
) -> np.ndarray:
    """Return 64-bit tabulation hashes of each string's prefix at each given length; None uses the whole string.

    A complete string hashes differently from an identical prefix of a longer string.
    """
    characters, offsets = code_points(strings)
    starts, lengths = offsets[:-1], np.diff(offsets)
    char_hashes = mix64(
        concat_ranges(np.zeros_like(starts), lengths) << 21 | characters
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(char_hashes)])
    ends = [
        starts + (lengths if length is None else np.minimum(lengths, length))
        for length in prefix_lengths
    ]
    return np.stack(
        [
            mix64(prefix_sums[end] - prefix_sums[starts] + (end == offsets[1:]), seed)
            for seed, end in enumerate(ends)
        ]
    )


def word_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return stem_hashes(strings, (None,))[0]

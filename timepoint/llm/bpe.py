"""BPE encoding and decoding using lookup tables of distinct words and subword pieces.

Spark splits the texts into words, the tokenizer encodes each distinct word once, and the token ids are joined back by
position. Word frequencies are heavily skewed, so the join is split in two. The most frequent words form a size-bounded
table that is broadcast for a map-side join. Only occurrences of the remaining rare words are shuffled. Their token ids
are then joined back to the document, which is represented compactly as indices into the frequent-word table.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
)
from tokenizers import Tokenizer

from timepoint.llm.arrays import blocks, lengths_to_offsets
from timepoint.llm.tables import materialize_and_free_shuffles, sha256
from timepoint.llm.text import (
    TokenizedTexts,
    text_or_empty,
    release_memory_after,
    use_small_buffers,
)

# Split only where the tokenizer is guaranteed to split too: at spaces and line feeds, and between a Latin-1 letter
# and the punctuation after it. The tokenizer handles any further splits within a word.
_LETTER_THEN_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?$%&*#)])"
_PRETOKENIZATION_EXAMPLE = (
    "Wait, it's  5\ttimes.\nÉté!",
    ["Wait", ",", "it's", "5\ttimes", ".", "Été", "!"],
)

MAX_FREQUENT_WORDS = 500_000

_MAX_FREQUENT_WORD_BYTES = 64
_WORDS_PER_BLOCK = 1 << 19
_PACKED_BYTES_PER_BLOCK = 1 << 18
_DECODED_IDS_PER_BLOCK = 1 << 19
_ENCODED_BYTES_PER_BLOCK = 1 << 13
_RARE_WORD_ID = 0
_BLOCK_SCHEMA = "distinct_ids array<int>, block binary"

# Takes a block of rows and its id-to-piece lookup table, and returns the decoded rows.
_BatchDecoder = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]


@dataclass(frozen=True)
class WordBpe:
    """Wrapper for a ``tokenizers`` tokenizer that drops whitespace and decodes to space-separated pieces."""

    tokenizer: Tokenizer

    @classmethod
    def from_file(cls, path: str | Path) -> WordBpe:
        tokenizer, (text, words) = (
            Tokenizer.from_file(str(path)),
            _PRETOKENIZATION_EXAMPLE,
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        text_ids, *ids_per_word = (
            tokenizer.encode(sample, add_special_tokens=False).ids
            for sample in (text, *words)
        )
        if tokenizer.decoder is not None or text_ids != sum(ids_per_word, []):
            raise ValueError(f"{path} does not encode and decode word by word")
        return cls(tokenizer)

    def word_table(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``count`` and packed token ``ids``."""
        use_small_buffers(docs.sparkSession)
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(self.tokenizer)

        def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for words in release_memory_after(batches):
                for block in blocks(
                    pc.binary_length(words).to_numpy(), _ENCODED_BYTES_PER_BLOCK
                ):
                    block_words = words[block].to_pylist()
                    encoding = tokenizer_bc.value.encode(
                        block_words, is_pretokenized=True, add_special_tokens=False
                    )
                    yield _pack(
                        np.array(encoding.ids),
                        np.searchsorted(
                            encoding.word_ids, np.arange(len(block_words) + 1)
                        ),
                    )

        partial_counts = docs.select(_split_words().alias("words")).mapInArrow(
            _count_words, "word string, count long"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        return word_counts.withColumn("ids", arrow_udf(encode_words, "binary")("word"))

    def encode(
        self, docs: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
    ) -> DataFrame:
        """Encode each row's full text, returning ``doc_id``, ``n_tokens``, 32-bit ``token_bytes`` and ``token_ids``.

        No special tokens are added, and nothing is truncated or padded. Null, empty or blank text produces no tokens.
        Duplicate rows and rows with a null ``doc_id`` are encoded normally; empty input returns no rows. At most
        ``max_frequent_words`` words are broadcast, each limited to 64 bytes including its token ids.
        """
        indexed_docs, frequent_words_bc = self._numbered_texts(docs, max_frequent_words)
        schema = _select_encoded_rows(docs).schema
        encoded = indexed_docs.mapInArrow(
            lambda batches: map(
                _to_encoded_batch, _join_ids(frequent_words_bc, batches)
            ),
            schema,
        )
        return encoded.select("row.*", "token_ids")

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with a ``decoded`` column of space-separated pieces, including special tokens.

        Null and unknown ids are skipped, and a row with no ids decodes to an empty string. An existing ``decoded``
        column is overwritten.
        """
        passthrough_cols = (
            struct("*").withField("decoded", lit("")).dropFields("token_ids")
        )
        rows = encoded.select(
            passthrough_cols.alias("row"), col("token_ids").cast("array<int>")
        )
        return self._join_pieces(
            rows.mapInArrow(_compress_id_blocks, _BLOCK_SCHEMA), rows, _decode_batch
        )

    def round_trip(
        self,
        docs: DataFrame,
        max_frequent_words: int = MAX_FREQUENT_WORDS,
        write_ids: bool = False,
    ) -> DataFrame:
        """Compute ``decode(encode(docs))`` using two Python workers per task instead of three.

        If ``write_ids`` is set, token ids are materialized to shared storage before decoding. This costs disk space but
        needs only one worker per task. Workers outlive their tasks, so it also saves memory for the rest of the session.
        """
        indexed_docs, frequent_words_bc = self._numbered_texts(docs, max_frequent_words)
        id_blocks = indexed_docs.mapInArrow(
            lambda batches: _compress_id_blocks(_join_ids(frequent_words_bc, batches)),
            _BLOCK_SCHEMA,
        )
        return self._join_pieces(
            materialize_and_free_shuffles(id_blocks) if write_ids else id_blocks,
            _select_encoded_rows(docs),
            _decode_encoded_batch,
        )

    def _numbered_texts(
        self, docs: DataFrame, max_frequent_words: int
    ) -> tuple[DataFrame, Broadcast]:
        """Return texts as word ids (``numbers``) and rare-word token ids (``rare``), plus the frequent-word broadcast."""
        word_table = materialize_and_free_shuffles(self.word_table(docs))
        frequent_words_bc = docs.sparkSession.sparkContext.broadcast(
            _get_most_frequent_words(
                word_table, min(max_frequent_words, sys.maxunicode)
            )
        )
        join_key = substring(
            sha256(concat_ws(":", "doc_id", sha2(text_or_empty(), 256))), 1, 16
        ).alias("key")
        rare_token_ids = materialize_and_free_shuffles(
            docs.select(join_key, _extract_rare_words(frequent_words_bc).alias("words"))
            .dropDuplicates(["key"])
            .select("key", posexplode_outer("words").alias("position", "word"))
            .join(word_table, "word")
            .repartition("key")
            .groupBy("key")
            .agg(
                sort_array(collect_list(struct("position", "ids")))["ids"].alias("rare")
            )
        )
        indexed_docs = docs.select(
            "doc_id", join_key, _word_numbers(frequent_words_bc).alias("numbers")
        )
        # The sort-merge join's shuffle keeps the upstream and downstream Python steps in separate tasks.
        return (
            indexed_docs.join(rare_token_ids.hint("merge"), "key", "left").drop("key"),
            frequent_words_bc,
        )

    def _join_pieces(
        self, id_blocks: DataFrame, rows: DataFrame, spell: _BatchDecoder
    ) -> DataFrame:
        """Join each block's distinct token ids to the vocabulary, then decode the block with ``spell``.

        The lookup table is bounded by the vocabulary size and is broadcast, so a block and its ids stay in the same
        partition and in order.
        """
        spark = rows.sparkSession
        vocabulary = self.tokenizer.get_vocab()
        use_small_buffers(spark)
        pieces = pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": list(vocabulary)}
        )
        # Emit one row per distinct id, followed by one row containing the block itself.
        id_structs = transform(
            "distinct_ids",
            lambda id_: struct(id_.alias("id"), lit(None).alias("block")),
        )
        exploded = id_blocks.select(
            inline(concat(id_structs, array(struct(lit(None).alias("id"), "block"))))
        )
        joined = exploded.join(broadcast(spark.createDataFrame(pieces)), "id", "left")
        schema = rows.select("row", lit("").alias("decoded")).schema
        decoded = joined.mapInArrow(partial(_decode_blocks, spell), schema)
        return decoded.select(
            col("row").withField("decoded", col("decoded")).alias("row")
        ).select("row.*")


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row of integers into bytes, using UTF-8 as a varint encoding so small values take one or two bytes."""
    characters = values.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    rows = (
        characters[start:end]
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    )
    return pa.array((row.encode("utf-8", "surrogatepass") for row in rows), pa.binary())


def _unpack(packed: pa.Array) -> pa.ListArray:
    rows = [row.decode("utf-8", "surrogatepass") for row in packed.to_pylist()]
    values = np.frombuffer("".join(rows).encode("utf-32-le", "surrogatepass"), "<i4")
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.array([len(row) for row in rows])), values
    )


def _split_words() -> Column:
    return split(replace(text_or_empty(), lit("\n"), lit(" ")), " ")


def _iter_word_blocks(word_lists: pa.ListArray) -> Iterator[TokenizedTexts]:
    for block in blocks(word_lists.value_lengths().to_numpy(), _WORDS_PER_BLOCK):
        words = TokenizedTexts.of_lists(word_lists[block])
        spaced_words = pc.replace_substring_regex(
            words.distinct, _LETTER_THEN_PUNCTUATION, r"\1 \2"
        )
        yield words.replaced_by(pc.split_pattern(spaced_words, " "))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in release_memory_after(batches):
        for words in _iter_word_blocks(batch["words"]):
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )


def _get_most_frequent_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` short words by descending count. A histogram finds the cutoff without a full sort."""
    short_words = word_table.filter(
        octet_length("word") + octet_length("ids") <= _MAX_FREQUENT_WORD_BYTES
    )
    histogram = short_words.groupBy("count").agg(count("*").alias("n_words"))
    cumulative = histogram.withColumn(
        "n_words", F.sum("n_words").over(Window.orderBy(desc("count")))
    )
    min_count = cumulative.filter(col("n_words") <= limit).agg(F.min("count")).scalar()
    return (
        short_words.filter(col("count") >= min_count)
        .toArrow()
        .sort_by([("count", "descending")])
        .drop_columns("count")
    )


def _lookup_word_ids(
    frequent_words: pa.Table, batches: Iterator[pa.ListArray]
) -> Iterator[tuple[TokenizedTexts, np.ndarray]]:
    """Yield blocks of texts with each word's 1-based index in ``frequent_words``, or ``_RARE_WORD_ID`` if absent."""
    for word_lists in release_memory_after(batches):
        for words in _iter_word_blocks(word_lists):
            # Build the hash table on the block, which has fewer words than the frequent-word table.
            indices = pc.index_in(frequent_words["word"], words.distinct)
            word_ids = np.full(len(words.distinct), _RARE_WORD_ID, "<i4")
            word_ids[indices.drop_null().to_numpy()] = (
                np.flatnonzero(indices.is_valid().to_numpy()) + 1
            )
            yield words, word_ids[words.codes]


def _extract_rare_words(frequent_words_bc: Broadcast) -> Column:
    def select_rare_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, word_ids in _lookup_word_ids(frequent_words_bc.value, batches):
            is_rare = word_ids == _RARE_WORD_ID
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.offsets],
                words.distinct.take(words.codes[is_rare]),
            )

    return arrow_udf(select_rare_words, "array<string>")(_split_words())


def _word_numbers(frequent_words_bc: Broadcast) -> Column:
    def pack_word_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words, word_ids in _lookup_word_ids(frequent_words_bc.value, batches):
            yield _pack(word_ids, words.offsets)

    return arrow_udf(pack_word_ids, "binary")(_split_words())


def _select_encoded_rows(docs: DataFrame) -> DataFrame:
    """Return a placeholder DataFrame with the output schema of :func:`_to_encoded_batch`."""
    n_tokens, token_bytes, token_ids = (
        lit(None).cast(dtype) for dtype in ("long", "binary", "array<int>")
    )
    row = struct("doc_id", n_tokens.alias("n_tokens"), token_bytes.alias("token_bytes"))
    return docs.select(row.alias("row"), token_ids.alias("token_ids"))


def _join_ids(
    frequent_words_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokens_by_word_id = pa.concat_arrays(
        [pa.nulls(1, pa.binary()), *frequent_words_bc.value["ids"].chunks]
    )
    for batch in release_memory_after(batches):
        for block in blocks(
            pc.binary_length(batch["numbers"]).to_numpy(), _PACKED_BYTES_PER_BLOCK
        ):
            word_ids = _unpack(batch["numbers"][block])
            packed_tokens = tokens_by_word_id.take(word_ids.values)
            packed_tokens = pc.replace_with_mask(
                packed_tokens, packed_tokens.is_null(), batch["rare"][block].flatten()
            )
            ids = _unpack(
                pc.binary_join(
                    pa.ListArray.from_arrays(word_ids.offsets, packed_tokens), b""
                )
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][block], "token_ids": ids})


def _to_encoded_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["token_ids"]
    row_fields = {
        "doc_id": batch["doc_id"],
        "n_tokens": ids.value_lengths().cast(pa.int64()),
        "token_bytes": pa.array(
            [doc_tokens.values.to_numpy().tobytes() for doc_tokens in ids], pa.binary()
        ),
    }
    return pa.record_batch(
        {"row": pa.record_batch(row_fields).to_struct_array(), "token_ids": ids}
    )


def _compress_id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows with ``token_ids`` into compressed, size-bounded blocks, each paired with its distinct ids."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in release_memory_after(batches):
        for block in blocks(
            batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
            _DECODED_IDS_PER_BLOCK,
        ):
            ids = batch["token_ids"][block].flatten().unique()
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                writer.write_batch(batch[block])
            distinct_ids = pa.ListArray.from_arrays([0, len(ids)], ids)
            yield pa.record_batch(
                {
                    "distinct_ids": distinct_ids,
                    "block": [stream.getvalue().to_pybytes()],
                }
            )


def _decode_blocks(
    spell: _BatchDecoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    buffered_pieces: list[pa.RecordBatch] = []
    for batch in release_memory_after(batches):
        start = 0
        for end in pc.indices_nonzero(batch["block"].is_valid()).to_pylist():
            pieces = (
                pa.concat_batches([*buffered_pieces, batch[start:end]])
                .drop_columns("block")
                .drop_null()
            )
            yield spell(
                pa.ipc.open_stream(
                    batch["block"][end].as_py(), options=options
                ).read_next_batch(),
                pieces,
            )
            buffered_pieces, start = [], end + 1
        buffered_pieces.append(batch[start:])


def _decode_encoded_batch(
    ids: pa.RecordBatch, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    return _decode_batch(_to_encoded_batch(ids), pieces)


def _decode_batch(rows: pa.RecordBatch, pieces: pa.RecordBatch) -> pa.RecordBatch:
    piece_indices = pc.index_in(rows["token_ids"].flatten(), pieces["id"])
    id_offsets = lengths_to_offsets(
        rows["token_ids"].value_lengths().fill_null(0).to_numpy()
    )
    offsets = lengths_to_offsets(
        piece_indices.is_valid().to_numpy(zero_copy_only=False)
    )[id_offsets]
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, pieces["piece"].take(piece_indices.drop_null())
        ),
        " ",
    )
    return pa.record_batch({"row": rows["row"], "decoded": decoded})

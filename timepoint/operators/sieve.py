"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match a join key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    zeroifnull,
)

from timepoint.sources.scratch import materialize

_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_MOST_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches and definite non-matches on a 64-bit key hash.

    ``hashes_df`` has the hashes to match as its only column and is read twice. They populate a broadcast Bloom filter
    of at most 16 MB. Exceeding its capacity only adds false positives; the caller must verify the possible matches.
    """
    n_words = min(hashes_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def word_index(hash_col: Column) -> Column:
        return (shiftrightunsigned(hash_col, 6 * _BITS_PER_KEY) % n_words).alias(
            "_word"
        )

    def bit_mask(hash_col: Column) -> Column:
        positions = (
            shiftright(hash_col, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    hash_col = col("_hash")
    bloom_df = materialize(
        hashes_df.toDF("_hash")
        .groupBy(word_index(hash_col))
        .agg(bit_or(bit_mask(hash_col)).alias("_bits"))
    )
    probed_df = (
        df.withColumn("_hash", key_hash)
        .select("*", word_index(hash_col))
        .join(broadcast(bloom_df), "_word", "left")
    )
    might_match = zeroifnull("_bits").bitwiseAND(bit_mask(hash_col)) == bit_mask(
        hash_col
    )
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)

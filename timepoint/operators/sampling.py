"""Deterministic sampling based on the seed and row contents, independent of row order and partitioning."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expm1, log1p, when

from timepoint.functions.draws import row_hash, uniform
from timepoint.operators.reshape import repeat_rows

# The probability of too few candidates for an exact sample is below exp(-_TAIL_BOUND_EXPONENT), about 1e-26.
_TAIL_BOUND_EXPONENT = 60


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``, a deterministic row hash that also distinguishes duplicate rows."""
    copies = repeat_rows(
        df.groupBy(*df.columns).agg(count("*").alias("n_copies")), "n_copies"
    )
    return copies.select(*df.columns, row_hash(*df.columns, "copy_no").alias("row_key"))


def select_sample_candidates(
    df: DataFrame, population: int, max_copies: int, size: int, seed: int
) -> DataFrame:
    """Return candidate rows for the ``size`` lowest of ``population`` uniform draws, with ``row_key`` and ``draw``.

    As in scalable simple random sampling (Meng, 2013), only slightly more than ``size`` rows remain. Duplicate rows
    need independent draws but can only be distinguished by counting them. Each row is therefore hashed to a uniform
    value ``u``. The minimum draw of its ``c`` copies is ``1 - (1 - u) ** (1 / c)``, and the others are uniform above
    that. The minimum is at least ``u / c``, so bounding ``c`` by ``max_copies`` filters out nearly all rows before
    the shuffle that counts them.
    """
    if size < 0:
        raise ValueError(f"the sample size must not be negative, but is {size}")
    threshold = (
        size
        + _TAIL_BOUND_EXPONENT
        + math.sqrt(_TAIL_BOUND_EXPONENT**2 + 2 * _TAIL_BOUND_EXPONENT * size)
    ) / population
    base_draw = uniform(seed, "sample", row_hash(*df.columns))
    min_draw = col("_lowest")
    row_counts = (
        df.filter(base_draw <= threshold * max_copies)
        .groupBy(*df.columns)
        .agg(count("*").alias("n_copies"))
        .withColumn("_lowest", -expm1(log1p(-base_draw) / col("n_copies")))
        .filter(min_draw <= threshold)
    )
    row_key = row_hash(*df.columns, "copy_no")
    draw = when(col("copy_no") == 1, min_draw).otherwise(
        min_draw + (1 - min_draw) * uniform(seed, "copy", row_key)
    )
    copies = repeat_rows(row_counts, "n_copies").select(
        *df.columns, row_key.alias("row_key"), draw.alias("draw")
    )
    return copies.filter(col("draw") <= threshold)


def take_exact_sample(candidates: DataFrame, size: int) -> DataFrame:
    """Take a uniform sample of exactly ``size`` rows from :func:`select_sample_candidates`, or all rows if fewer."""
    return candidates.orderBy("draw", *candidates.columns).limit(size).drop("draw")

"""Deterministic random numbers derived from a seed and a row's content.

Unlike ``rand(seed)``, these do not depend on partitioning or row order, so they are stable across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    floor,
    get,
    isnull,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from timepoint.functions import ColumnOrName

_FRACTION_BITS = 52


def row_hash(*columns: ColumnOrName) -> Column:
    """Return a 64-bit row hash that also distinguishes rows with nulls in different columns."""
    return xxhash64(*columns, *map(isnull, columns))


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform draw from the open interval (0, 1). Different salts give independent draws."""
    bits = shiftrightunsigned(
        xxhash64(lit(f"{seed}/{salt}"), *key_cols), 64 - _FRACTION_BITS
    )
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def uniform_integer(draw: Column, lower: int, upper: int) -> Column:
    """Map a uniform draw to an integer between ``lower`` and ``upper``, inclusive."""
    return (floor(draw * (upper - lower + 1)) + lower).cast("int")


def uniform_choice(draw: Column, options: Sequence[str]) -> Column:
    """Map a uniform draw to one of ``options``."""
    return get(lit(list(options)), uniform_integer(draw, 0, len(options) - 1))


def standard_normal(u1: Column, u2: Column) -> Column:
    """Map two independent uniform draws to a standard normal draw using the Box-Muller transform."""
    return sqrt(log(u1) * -2) * cos(u2 * math.tau)

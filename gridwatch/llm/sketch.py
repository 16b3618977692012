"""A sketch of fixed size that tells most keys outside a set from those in it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 24


def sketch_keys(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for the first ``BITS`` bits of each 64-bit key in ``column``.

    It takes 2 MB, however many keys there are. With more than a few million keys
    it tells fewer others apart, but it never denies a key of the set.
    """
    spot = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), spot.bitwiseAND(F.lit(63)).cast("int"))
    sketch = np.zeros(1 << (BITS - 6), np.int64)
    for at, bits in keys.groupBy(F.shiftright(spot, 6).alias("at")).agg(F.bit_or(bit)).collect():
        sketch[at] = bits
    return sketch.view(np.uint64)


def in_sketch(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys outside the set."""
    spot = keys.view(np.uint64) >> np.uint64(64 - BITS)
    return (sketch[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1

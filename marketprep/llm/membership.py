"""A bit table of bounded size that tells which hashes may occur in a large set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 20, 27  # as powers of two: 128 KB to 16 MB


class Membership:
    """Never denies a hash of the set. Others pass too, the more of them the larger the set is for the table."""

    def __init__(self, hashes: DataFrame, column: str, count: int):
        self.bits = min(max((64 * count).bit_length(), LEAST_BITS), MOST_BITS)
        slot = F.shiftrightunsigned(column, 64 - self.bits) + 1  # positions count from 1
        rows = hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
        self.table = np.zeros(1 << self.bits - 3, np.uint8)
        for r in rows:
            at = (r["bucket"] - 1) * 4096
            self.table[at : at + 4096] = np.frombuffer(r["bits"], np.uint8)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        slot = (hashes.astype(np.uint64) >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.table[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)

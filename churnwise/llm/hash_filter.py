"""A small stand-in for a large set, to leave rows out before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import shuffles_dropped

#: A filter has 16 bits for each hash, and at most 2**28 (32 MB).
FILTER_BITS = 28


@dataclass
class Filter:
    """A bitmap of 64-bit hashes by their leading bits. With more hashes than it is made for, it only lets more others through."""

    shift: np.uint64
    bits: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> Filter:
        """hashes: a table with one column."""
        hashes = hashes.toDF("hash")
        size = min(FILTER_BITS, max(15, (16 * hashes.count()).bit_length()))
        place = F.shiftrightunsigned("hash", 64 - size) + 1
        with shuffles_dropped(hashes.sparkSession):
            parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
        bitmap = np.zeros((1 << size - 15, 4096), np.uint8)
        for part, bits in zip(parts.column("part").to_pylist(), parts.column("bits"), strict=True):
            bitmap[part - 1] = np.frombuffer(bits.as_buffer(), np.uint8)
        return cls(np.uint64(64 - size), bitmap.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> self.shift
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

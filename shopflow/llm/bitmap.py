"""A bounded bitmap of 64-bit fingerprints, for dropping rows that cannot find a partner.

The bitmap has a fixed number of bits whatever the input, so it may be broadcast.  It never misses
a fingerprint; a fuller bitmap only lets more other rows through to the join that decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_LOG2 = 25


def build_bitmap(df: DataFrame, fingerprint: Column) -> np.ndarray:
    """The bits of all fingerprints as bytes (4 MB); Spark ORs the bits of each 64-bit word first,
    so the driver receives at most 2^19 words."""
    words = (df.select(F.shiftrightunsigned(fingerprint, 64 - BITS_LOG2).alias("bit"))
             .select(F.expr("bit >> 6").alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")))
    out = np.zeros(1 << (BITS_LOG2 - 6), np.int64)
    for row in words.toLocalIterator():
        out[row.word] = row.bits
    return np.unpackbits(out.view(np.uint8), bitorder="little").view(bool)


def pack(bitmap: np.ndarray) -> bytes:
    return np.packbits(bitmap, bitorder="little").tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").view(bool)


def may_hold(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """For each fingerprint, whether the bitmap may hold it."""
    return bitmap[(fingerprints.view(np.uint64) >> np.uint64(64 - BITS_LOG2)).astype(np.int64)]

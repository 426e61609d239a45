"""Bitmaps of hashed values: small, of bounded size, and without false negatives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 27


def cells_of(hashes: np.ndarray, row: int, bits: int) -> np.ndarray:
    """Cell, from 0, of each 64-bit hash in one row of a sketch; rows read different bits."""
    return ((hashes >> np.uint64(row * (64 - MAX_BITS))) & np.uint64((1 << bits) - 1)).astype(np.int64)


def bitmap(cells: DataFrame, bits: int) -> np.ndarray:
    """The set of cells in column ``cell``, at most 16 MB on the driver.

    A sparse set is folded in half until about one cell in 32 is taken, so that
    tasks hold no more than the number of values needs.
    """
    cell = F.col("cell") + 1
    parts = (
        cells.groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("part"))
        .collect()
    )
    size = max(1 << bits >> 3, 4096)
    out = np.zeros(size, np.uint8)
    for bucket, part in parts:
        out[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    while len(out) > 4096 and int(np.bitwise_count(out).sum()) * 8 <= len(out):
        out = out[: len(out) // 2] | out[len(out) // 2 :]
    return out


def holds(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    cells = cells & (len(bitmap) * 8 - 1)
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1

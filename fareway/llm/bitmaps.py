"""A filter of fixed size over the hashes in a column.

The filter has one bit for each of ``2**bits`` hash values, whatever the data's
size, so it can always be sent to every executor. It has no false negatives: a
value that is in the column always passes. Others pass by chance, more of them
as the filter fills, so an exact join must follow where that matters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bitmap_of(df: DataFrame, column: str, bits: int = 26) -> np.ndarray:
    """One bit per value of the lowest ``bits`` bits of a long column, gathered as whole 64-bit words."""
    slot = F.col(column).bitwiseAND((1 << bits) - 1)
    rows = (df.select(slot.alias("slot"))
            .select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bit")))
    table = rows.toArrow()
    filled = np.zeros(1 << (bits - 6), dtype=np.int64)
    filled[table.column("word").to_numpy()] = table.column("bit").to_numpy()
    return filled.view(np.uint64)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes have their bit set."""
    slot = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)

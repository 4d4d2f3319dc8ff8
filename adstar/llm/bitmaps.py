"""Filters of a fixed size that tell tasks which of many keys to treat specially."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_bitmap(slots: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``bits`` bits, in words of 32, with the bits of the column
    ``slot`` set.  What reaches the driver is bounded by the bitmap's size."""
    words = (slots.groupBy(F.expr("cast(slot div 32 as int)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1, cast(slot % 32 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(bits // 32, np.int32)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap

"""Joins that broadcast one side only where its measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def small_side(frame: DataFrame, row_bytes: int, most: int = BROADCAST_BYTES) -> DataFrame:
    """``frame`` hinted for broadcast if its counted rows fit ``most`` bytes, else as it is.

    ``frame`` must be cheap to read again, such as a checkpoint.
    """
    return F.broadcast(frame) if frame.count() * row_bytes <= most else frame

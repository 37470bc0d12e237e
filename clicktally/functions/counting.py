"""The three action counters, defined once for batch and stream.

Each counter is a sum of 0/1 flags, so it combines map-side (partial
aggregation) and merges across micro-batches.  Actions match exactly: case
and spaces matter, and any other or null action adds to no counter while
still creating its group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktally.schema import COUNT_COLUMNS, DAY_MS


def action_flag(action: str, column: str = "action") -> Column:
    """1 when the row's action is exactly ``action``, else 0 (null included)."""
    return F.when(F.col(column) == F.lit(action), F.lit(1)).otherwise(F.lit(0))


def action_counts(column: str = "action") -> list[Column]:
    """Aggregates pageviewcount, addtocartcount, purchasecount as bigint."""
    return [F.sum(action_flag(action, column)).cast("bigint").alias(name) for name, action in COUNT_COLUMNS]


def event_count() -> Column:
    """Number of rows in the group, as bigint."""
    return F.count(F.lit(1)).cast("bigint").alias("events")


def count_names() -> list[str]:
    return [name for name, _ in COUNT_COLUMNS]


def floored(timestamp: Column, unit_ms: int, start_ms: int = 0) -> Column:
    """Start of the unit of an epoch-ms time; one unit starts at ``start_ms``, less than a unit after 1970.

    Times within the first unit of all count to the next.
    """
    first = F.lit(-(1 << 63) + unit_ms)
    inside = F.when(timestamp < first, first).otherwise(timestamp)
    return inside - F.pmod(F.pmod(inside, F.lit(unit_ms)) - start_ms, F.lit(unit_ms))


def utc_week(timestamp: Column) -> Column:
    """Start of the week, Monday at 00:00 UTC, of an epoch-ms time."""
    return floored(timestamp, 7 * DAY_MS, 4 * DAY_MS)


def utc_day(timestamp: Column) -> Column:
    """Start of the UTC day of an epoch-ms time."""
    return floored(timestamp, DAY_MS)

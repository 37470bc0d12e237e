"""Columns computed by Python batch by batch.

The functions here turn a plain function over a list of texts into a Spark
column expression.  Spark partitions the work and ships only the named text
column to Python, in Arrow batches; a batch is cut further so that one call
sees a bounded number of bytes (a single longer text is its own call).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CALL_BYTES = 1 << 20


def pieces(texts: pa.Array, most: int = CALL_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` with at most ``most`` bytes each, or one row."""
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())).to_numpy(zero_copy_only=False)
    start = done = 0
    while start < len(texts):
        stop = max(start + 1, int(ends.searchsorted(done + most, side="right")))
        yield texts.slice(start, stop - start)
        done, start = int(ends[stop - 1]), stop


def text_column(
    make: Callable[[], Callable[[list], list]], returns: str, arrow_type: pa.DataType
) -> Callable[[Column], Column]:
    """A column function from text to ``returns``.

    ``make`` runs once per task and returns the function over a list of texts
    (None for null), which gives one value per text.  The column is marked
    nondeterministic so that Spark evaluates it once where both a filter and
    the output use it.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for texts in batches:
            # Each part leaves by itself: the results of a whole batch are never held together.
            for part in pieces(texts):
                yield pa.array(each(part.to_pylist()), arrow_type)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()

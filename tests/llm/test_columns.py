"""Text columns: what Python computes leaves it in bounded parts."""

from __future__ import annotations

import pyarrow as pa

from clicktally.llm import columns


def test_results_of_a_large_batch_leave_in_parts(spark):
    length = columns.text_column(lambda: lambda texts: [len(t or "") for t in texts], "int", pa.int32())
    texts = ["a" * columns.CALL_BYTES, None, "bb", "c" * columns.CALL_BYTES]
    found = list(length.func(iter([pa.array(texts), pa.array([], pa.string())])))
    assert len(found) > 1
    assert [n for part in found for n in part.to_pylist()] == [len(t or "") for t in texts]

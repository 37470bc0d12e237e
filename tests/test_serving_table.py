"""Serving table: upsert replaces by key, is idempotent, rejects bad writes."""

from __future__ import annotations

import pytest

from clicktally.schema import COUNTS_SCHEMA
from clicktally.sinks import serving_table


def rows(spark, data):
    return spark.createDataFrame(data, COUNTS_SCHEMA)


def table_rows(spark, path):
    return sorted(tuple(r) for r in serving_table.read(spark, path).collect())


def test_upsert_replaces_and_adds(spark, scratch):
    serving_table.create(spark, scratch, rows(spark, [("Acme", 1000, 5, 0, 0), ("Bolt", 1000, 1, 1, 0)]), n_buckets=4)
    write = rows(spark, [("Acme", 1000, 2, 0, 1), ("Acme", 2000, 1, 0, 0)])
    serving_table.upsert(spark, scratch, write)
    after = [("Acme", 1000, 2, 0, 1), ("Acme", 2000, 1, 0, 0), ("Bolt", 1000, 1, 1, 0)]
    assert table_rows(spark, scratch) == after
    serving_table.upsert(spark, scratch, write)
    assert table_rows(spark, scratch) == after


def test_null_counts_are_kept_and_replaced_whole(spark, scratch):
    serving_table.create(spark, scratch, rows(spark, [("A", 1, 1, 1, None), ("B", 1, 1, None, 1)]), n_buckets=4)
    serving_table.upsert(spark, scratch, rows(spark, [("A", 1, None, 2, 3)]))
    assert table_rows(spark, scratch) == sorted([("A", 1, None, 2, 3), ("B", 1, 1, None, 1)], key=str)


@pytest.mark.parametrize(
    "bad",
    [
        [("Acme", 1000, 1, 0, 0), ("Acme", 1000, 2, 0, 0)],
        [(None, 1000, 1, 0, 0)],
        [("Acme", None, 1, 0, 0)],
    ],
)
def test_bad_write_fails_before_touching_table(spark, scratch, bad):
    before = [("Acme", 1000, 5, 0, 0)]
    serving_table.create(spark, scratch, rows(spark, before), n_buckets=4)
    with pytest.raises(serving_table.KeyViolation):
        serving_table.upsert(spark, scratch, rows(spark, bad))
    assert table_rows(spark, scratch) == before


def test_product_history_reads_one_product_in_time_order(spark, scratch):
    data = [("K", 3, 1, 0, 0), ("K", 1, 0, 1, 0), ("k", 2, 0, 0, 1), ("K ", 2, 1, 1, 1), ("Z", 1, 1, 1, 1)]
    serving_table.create(spark, scratch, rows(spark, data), n_buckets=4)
    got = serving_table.product_history(spark, scratch, "K")
    assert [tuple(r) for r in got.collect()] == [("K", 1, 0, 1, 0), ("K", 3, 1, 0, 0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan


def test_change_report(spark):
    old = rows(spark, [("A", 1, 1, 1, 1), ("B", 1, 1, 1, None), ("C", 1, 1, 1, 1), ("D", 1, 0, 0, 0)])
    new = rows(spark, [("A", 1, 1, 1, 1), ("B", 1, 1, 1, None), ("C", 1, 2, 1, 1), ("E", 1, 0, 0, 0)])
    got = {r.product: r.status for r in serving_table.change_report(old, new).collect()}
    assert got == {"A": "unchanged", "B": "replaced", "C": "replaced", "D": "kept", "E": "added"}


def test_upsert_lists_only_the_days_it_writes(spark, scratch):
    day = 86_400_000
    serving_table.create(spark, scratch, rows(spark, [("A", d * day, 1, 0, 0) for d in range(5)]), n_buckets=1)
    write = serving_table._with_partitions(rows(spark, [("A", 2 * day, 9, 0, 0), ("A", 7 * day, 1, 0, 0)]), 1, True)
    files = serving_table._touched_partitions(spark, scratch, write, True).inputFiles()
    assert files and all(f"/day={2 * day}/" in name for name in files)

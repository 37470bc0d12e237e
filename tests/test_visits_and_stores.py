"""Visits, carts, merged totals, external stores, and what upserts read and leave behind."""

from __future__ import annotations

import os
import random

import pytest
from clicktally.operators import reports, visits
from clicktally.plans import batch_jobs
from clicktally.schema import COUNTS_SCHEMA
from clicktally.sinks import external_store, serving_table
from clicktally.workspace import shared_dir
from frames import log_frame

PAUSE = 1_800_000
DAY = 86_400_000


def counts(spark, data):
    return spark.createDataFrame(data, COUNTS_SCHEMA)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_visits_equal_a_plain_version(spark):
    draw = random.Random(2)
    times = [-(1 << 63), (1 << 63) - 1, 0, PAUSE, 2 * PAUSE + 1, -1, -PAUSE - 1, *(draw.randrange(-40, 40) * PAUSE // 3 + draw.randrange(3) for _ in range(400))]
    actions = ("page_view", "add_to_cart", "purchase", "Purchase", None)
    events = [(draw.choice("abc"), t, draw.choice(actions)) for t in times] + [(None, 5, "purchase")] + [("bot", 7, "page_view")] * 50
    expected = []
    for visitor in "a", "b", "c", "bot":
        visit = []
        for t, action in sorted(((t, a) for v, t, a in events if v == visitor), key=lambda e: e[0]):
            if visit and t - visit[-1][0] > PAUSE:
                expected.append((visitor, visit))
                visit = []
            visit.append((t, action))
        expected.append((visitor, visit))
    expected = [(v, visit[0][0], visit[-1][0], len(visit), *(sum(a == name for _, a in visit) for name in actions[:3])) for v, visit in expected]
    found = visits.sessions(spark.createDataFrame(events, "visitor string, timestamp long, action string"))
    assert rows(found) == sorted(expected, key=str)


def test_carts_without_a_later_purchase(spark):
    events = [
        ("v", "kept", 5, "add_to_cart"), ("v", "kept", 4, "purchase"), ("v", "kept", 2, "add_to_cart"),
        ("v", "bought", 5, "add_to_cart"), ("v", "bought", 5, "purchase"), ("v", "seen", 5, "page_view"),
        (None, "kept", 5, "add_to_cart"), ("v", None, 5, "add_to_cart"), ("V", "kept", 1, "add_to_cart"),
    ]
    frame = spark.createDataFrame(events, "visitor string, product string, timestamp long, action string")
    assert rows(visits.abandoned_carts(frame)) == [("V", "kept", 1), ("v", "kept", 5)]


def test_no_event_time_is_served_twice(spark):
    served = counts(spark, [("a", 9, 5, None, 1), ("a", 10, 100, 100, 100), ("b", 1, None, None, None)])
    events = spark.createDataFrame([("a", 10, "purchase"), ("a", 9, "purchase"), ("c", 11, "other")], "product string, timestamp long, action string")
    assert rows(reports.merged_totals(served, events, 10)) == [("a", 5, 0, 2), ("b", 0, 0, 0), ("c", 0, 0, 0)]


LOG = ["5,r,page_view, ,v,p,a ,x", "5,r,purchase, ,v,p,É,x", "5,r,purchase, ,v,p,,x", "bad"]


@pytest.mark.parametrize("format", ["orc", "json"])
def test_job_with_a_store_of_any_format(spark, scratch, format):
    path = {"path": f"{scratch}/store"}
    store = external_store.Store(format, path, path)
    external_store.create(counts(spark, [("a ", 5, 7, 7, 7), ("a", 5, None, 1, 1)]), store)
    expected = [("a ", 5, 1, 0, 0), ("a", 5, None, 1, 1), ("É", 5, 0, 0, 1)]
    for _ in range(2):
        batch_jobs.batch_job_to_store(spark, log_frame(spark, LOG), store, f"{scratch}/quarantine")
        assert rows(external_store.read(spark, store)) == sorted(expected, key=str)
    with pytest.raises(serving_table.KeyViolation):
        external_store.upsert(spark, store, counts(spark, [(None, 1, 1, 1, 1)]))
    assert rows(external_store.read(spark, store)) == sorted(expected, key=str)


def test_a_store_that_replaces_keys_only_gets_new_rows(spark, scratch):
    path = {"path": f"{scratch}/store"}
    store = external_store.Store("orc", path, path, replaces_keys=True)
    external_store.create(counts(spark, [("a", 1, 1, 1, 1)]), store)
    external_store.upsert(spark, store, counts(spark, [("b", 1, 2, 2, 2)]))
    assert rows(external_store.read(spark, store)) == [("a", 1, 1, 1, 1), ("b", 1, 2, 2, 2)]


def test_upserts_leave_no_staged_folder_unless_they_fail(spark, scratch):
    staged = lambda: {n for n in os.listdir(shared_dir(spark).removeprefix("file:")) if n.startswith("clicktally-upsert")}
    serving_table.create(spark, scratch, counts(spark, [("a", 1, 1, 1, 1)]))
    before = staged()
    for i in range(3):
        serving_table.upsert(spark, scratch, counts(spark, [("a", i * DAY, i, i, i)]))
    assert staged() == before
    with pytest.raises(serving_table.KeyViolation):
        serving_table.upsert(spark, scratch, counts(spark, [("a", 1, 1, 1, 1)] * 2))
    assert len(staged() - before) == 1


def test_only_partitions_of_a_write_are_read(spark, scratch):
    serving_table.create(spark, f"{scratch}/table", counts(spark, [("a", i * DAY, 1, 1, 1) for i in range(20)]), n_buckets=1)
    table = spark.read.parquet(f"{scratch}/table").where("day is not null")  # leaves out the table's own notes
    old = serving_table.only_partitions_of(table, table.where(f"day = {3 * DAY}"), ["day"], f"{scratch}/names")
    assert old.count() == 1
    assert "dynamicpruning" in old._jdf.queryExecution().executedPlan().toString()


def test_lookup_of_many_products_reads_their_buckets(spark, scratch):
    data = [(p, t * DAY, t, None, 1) for p in ("a", "A", "b ", "c", *map(str, range(40))) for t in (3, 1, 2)]
    serving_table.create(spark, scratch, counts(spark, data), n_buckets=16)
    found = serving_table.lookup(spark, scratch, ["b ", "a", "none", "a"])
    got = list(map(tuple, found.collect()))
    assert sorted(got) == sorted(r for r in data if r[0] in ("a", "b "))
    assert [r[1] for r in got] == [DAY, 2 * DAY, 3 * DAY] * 2
    assert "PartitionFilters: [bucket" in found._jdf.queryExecution().executedPlan().toString()
    assert serving_table.lookup(spark, scratch, []).count() == 0


def test_log_events_lie_by_day_and_reload_whole(spark, scratch):
    line = lambda t, p: f"{t},r,page_view, ,v,p,{p},x"
    load = lambda lines, file: batch_jobs.log_to_event_table(spark, log_frame(spark, lines, file), f"{scratch}/table", f"{scratch}/bad")
    load([line(1, "a"), line(DAY, "b"), line(-1, "c"), "bad"], "1.csv")
    load([line(1, "d")], "2+2.csv")
    assert {n for n in os.listdir(f"{scratch}/table".removeprefix("file:")) if "=" in n} == {"event_day=0", f"event_day={DAY}", f"event_day={-DAY}"}
    load([line(2 * DAY, "e")], "1.csv")
    read = batch_jobs.read_log_event_table(spark, f"{scratch}/table").select("source_file", "event_day", "product")
    assert rows(read) == [("1.csv", 2 * DAY, "e"), ("2+2.csv", 0, "d")]

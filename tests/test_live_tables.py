"""Small live results over a message stream: late, repeated and redelivered messages, restarts, replays."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from clicktally.plans import batch_jobs
from clicktally.schema import COUNTS_SCHEMA, MESSAGE_SCHEMA
from clicktally.sinks import serving_table
from clicktally.sources import tables, topic
from clicktally.streaming import jobs, live_tables
from clicktally.workspace import fresh_dir
from pyspark.sql import functions as F

NOW = {"availableNow": True}
HOUR = 3_600_000


class Topic:
    """A topic folder to which a test adds messages, one file (and so one micro-batch) at a time."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.offset = spark, folder, 0

    def send(self, *payloads) -> None:
        rows = []
        for payload in payloads:
            value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
            appended = datetime(2026, 2, 1) + timedelta(seconds=self.offset)
            rows.append(("t", 0, self.offset, None, bytearray(value), appended, 0))
            self.offset += 1
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self):
        return topic.stream_messages(self.spark, self.folder, max_files_per_trigger=1)


def event(product, ts=HOUR, action="page_view", **more):
    return {"product": product, "timestamp": ts, "action": action, **more}


@pytest.fixture()
def sent(spark):
    return Topic(spark, fresh_dir(spark, "test-topic"))


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_any_statement_runs_once_per_micro_batch(spark, sent, scratch):
    spark.createDataFrame([("a", "Acme")], "product string, name string").createOrReplaceTempView("names")
    statement = "SELECT n.name, count(*) AS events, max(a.timestamp) AS latest FROM activity a JOIN names n USING (product) GROUP BY n.name"
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    run = lambda: live_tables.start_sql_job(sent.stream(), statement, out, checkpoint, NOW).awaitTermination()
    sent.send(event("a", 1), event("a", 2), event("b", 3), b"cut short")  # a broken payload made up for the test
    run()
    sent.send(event("a", 4))
    run()
    read = lambda: rows(tables.read_or_empty(spark, out, "name string, events long, latest long").drop("batch_id"))
    assert read() == [("Acme", 1, 4), ("Acme", 2, 2)]
    forget_last_commit(checkpoint)
    run()  # delivers the last micro-batch again
    assert read() == [("Acme", 1, 4), ("Acme", 2, 2)]


def forget_last_commit(checkpoint: str) -> None:
    """As if the job had died after writing its last micro-batch and before noting that: removes the test's own commit file."""
    folder = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max((n for n in os.listdir(folder) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(folder, name)):
            os.remove(os.path.join(folder, name))


def test_preview_covers_all_products_so_far(spark, sent, scratch):
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    run = lambda: live_tables.start_preview_job(sent.stream(), out, checkpoint, n=3, trigger=NOW).awaitTermination()
    sent.send(event("d", 10), event("b", 20), event("e", 30))
    run()
    assert rows(live_tables.read_preview(spark, out)) == [("b", 20, 1, 0, 0), ("d", 10, 1, 0, 0), ("e", 30, 1, 0, 0)]
    sent.send(event("B", 40, "purchase"), event("d", 5), event("e", 6))
    sent.send(event(None, 50), event("b", 1, "add_to_cart"))
    run()
    expected = [("B", 40, 0, 0, 1), ("b", 20, 1, 1, 0), (None, 50, 1, 0, 0)]
    assert rows(live_tables.read_preview(spark, out)) == expected
    forget_last_commit(checkpoint)
    run()
    assert rows(live_tables.read_preview(spark, out)) == expected


def test_late_views_correct_an_earlier_hour(spark, sent, scratch):
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    run = lambda: live_tables.start_trending_job(sent.stream(), out, checkpoint, k=2, trigger=NOW).awaitTermination()
    sent.send(*[event("a", HOUR)] * 3, *[event("b", 2 * HOUR - 1)] * 2, event("c", HOUR), event("z", -1), event("z", 0), event("a", HOUR, "Page_view"))
    run()
    assert rows(live_tables.read_trending(spark, out)) == [(-HOUR, 1, "z", 1), (HOUR, 1, "a", 3), (HOUR, 2, "b", 2)]
    sent.send(event("a", 5 * HOUR))
    sent.send(*[event("c", HOUR + 5)] * 2, event("A", 5 * HOUR))
    run()
    expected = [(-HOUR, 1, "z", 1), (5 * HOUR, 1, "A", 1), (5 * HOUR, 2, "a", 1), (HOUR, 1, "a", 3), (HOUR, 2, "c", 3)]
    assert rows(live_tables.read_trending(spark, out)) == sorted(expected, key=str)
    forget_last_commit(checkpoint)
    run()
    assert rows(live_tables.read_trending(spark, out)) == sorted(expected, key=str)


def test_replayed_messages_count_at_their_own_place(spark, sent, scratch):
    table, checkpoint, landing, replay = (f"{scratch}/{name}" for name in ("table", "checkpoint", "landing", "replay"))
    serving_table.create_empty(spark, table)
    run = lambda: jobs.start_totals_job(sent.stream(), table, checkpoint, landing, trigger=NOW, replay_path=replay).wait()
    quarantined = lambda: [r["offset"] for r in jobs.read_quarantine(spark, landing, replay).orderBy("offset").collect()]
    sent.send(event("a", 10, device={"os": "x"}), event("a", 20), event("n", 30, device=1), event(None, 40, device=1), event("a", "zz", device=1), b"{")
    run()
    assert rows(serving_table.read(spark, table)) == [("a", 20, 1, 0, 0)] and quarantined() == [0, 2, 3, 4, 5]
    jobs.replay_quarantine(spark, landing, replay)
    sent.send(event("a", 50, "purchase"))
    run()
    expected = [("a", 10, 2, 0, 1), ("n", 30, 1, 0, 0)]
    assert rows(serving_table.read(spark, table)) == expected and quarantined() == [3, 4, 5]
    jobs.replay_quarantine(spark, landing, replay)
    run()
    assert rows(serving_table.read(spark, table)) == expected and quarantined() == [3, 4, 5]


def test_rebuilding_replaces_the_whole_table(spark, sent, scratch):
    sent.send(event("a", 7), event("b", 8, device=1), event("a", 1))
    serving_table.create(spark, f"{scratch}/table", spark.createDataFrame([("a", 1, 9, 9, 9), ("gone", 2, 9, 9, 9)], COUNTS_SCHEMA), key=("product",))
    for _ in range(2):
        batch_jobs.rebuild_stream_table(spark, topic.read_messages(spark, sent.folder), f"{scratch}/table", f"{scratch}/bad")
        assert rows(serving_table.read(spark, f"{scratch}/table")) == [("a", 7, 2, 0, 0)]
        assert spark.read.parquet(f"{scratch}/bad").count() == 1


def test_copied_messages_keep_their_order_within_a_partition(spark, scratch):
    positions = [(p, o) for o in range(300) for p in range(3)]
    random.Random(4).shuffle(positions)
    messages = [("t", p, o, None, None, datetime(2026, 2, 1), 0) for p, o in positions]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).repartition(5).write.parquet(f"{scratch}/topic")
    topic.start_copy(topic.stream_messages(spark, f"{scratch}/topic"), f"{scratch}/copy", f"{scratch}/checkpoint", NOW).awaitTermination()
    place = F.struct(F.input_file_name(), F.monotonically_increasing_id())
    copied = spark.read.parquet(f"{scratch}/copy").withColumn("place", place).orderBy("place").collect()
    for partition in range(3):
        own = [r for r in copied if r["partition"] == partition]
        assert [r["offset"] for r in own] == list(range(300)) and len({r["place"][0] for r in own}) == 1


def test_jobs_without_messages_leave_no_rows(spark, scratch):
    assert live_tables.read_trending(spark, scratch).count() == live_tables.read_preview(spark, scratch).count() == 0
    assert tables.read_or_empty(spark, scratch, COUNTS_SCHEMA).columns == COUNTS_SCHEMA.fieldNames()

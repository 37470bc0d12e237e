"""Running totals as a stream: micro-batches, restarts, redelivery."""

from __future__ import annotations

import datetime
import json

from clicktally.schema import MESSAGE_SCHEMA
from clicktally.sinks import serving_table
from clicktally.sources import topic
from clicktally.streaming import jobs
from clicktally.workspace import fresh_dir

BASE = datetime.datetime(2026, 2, 1)

# (batch, partition, offset, timestamp, product, action): made-up messages.
MESSAGES = [
    (0, 0, 0, 2000, "Acme", "page_view"),
    (0, 0, 1, 2000, "Acme", "add_to_cart"),
    (0, 0, 2, 2500, "Bolt", "page_view"),
    (1, 0, 3, 1000, "Acme", "purchase"),
    (1, 0, 4, 3000, "Cora", "signup"),
    (2, 0, 5, 2000, "Acme", "page_view"),
]
FINAL = [("Acme", 2000, 2, 1, 1), ("Bolt", 2500, 1, 0, 0), ("Cora", 3000, 0, 0, 0)]


def _message_rows(batch_rows):
    out = []
    for _, partition, offset, ts, product, action in batch_rows:
        payload = {"timestamp": ts, "referrer": "R", "action": action, "previewspage": " ",
                   "visitor": "V", "page": "P", "product": product, "properties": None}
        append = BASE + datetime.timedelta(seconds=offset)
        out.append(("t", partition, offset, None, json.dumps(payload).encode(), append, 0))
    return out


def _land(spark, landing, batch_rows):
    spark.createDataFrame(_message_rows(batch_rows), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _run(spark, landing, table, checkpoint):
    # A restart keeps its checkpoint and its landing folder together.
    run = jobs.start_totals_job(
        topic.stream_messages(spark, landing), table, checkpoint, f"{checkpoint}-landed", trigger={"availableNow": True}
    )
    run.wait()


def _table(spark, table):
    return sorted(tuple(r) for r in serving_table.read(spark, table).collect())


def test_totals_across_batches_and_restarts(spark):
    landing, table, checkpoint = (fresh_dir(spark, x) for x in ("landing", "table", "ck"))
    serving_table.create_empty(spark, table, key=("product",), n_buckets=4)
    expected_after = [
        [("Acme", 2000, 1, 1, 0), ("Bolt", 2500, 1, 0, 0)],
        [("Acme", 2000, 1, 1, 1), ("Bolt", 2500, 1, 0, 0), ("Cora", 3000, 0, 0, 0)],
        FINAL,
    ]
    for batch, expected in enumerate(expected_after):
        _land(spark, landing, [m for m in MESSAGES if m[0] == batch])
        _run(spark, landing, table, checkpoint)  # a new start each time resumes the checkpoint
        assert _table(spark, table) == expected


def test_late_partition_with_lower_offsets_keeps_first_seen(spark):
    landing, table, checkpoint = (fresh_dir(spark, x) for x in ("landing", "table", "ck"))
    serving_table.create_empty(spark, table, key=("product",), n_buckets=4)
    moved = [(b, 1 if b == 1 else 0, o - 3 if b == 1 else o, ts, p, a) for b, _, o, ts, p, a in MESSAGES]
    rows = _message_rows(moved)
    # Arrival is by broker time, so batch 1 still arrives after batch 0.
    rows = [r[:5] + (BASE + datetime.timedelta(seconds=i),) + r[6:] for i, r in enumerate(rows)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(landing)
    _run(spark, landing, table, checkpoint)
    assert _table(spark, table) == FINAL


def test_redelivered_batch_changes_nothing(spark):
    table = fresh_dir(spark, "table")
    serving_table.create_empty(spark, table, key=("product",), n_buckets=4)
    batch = spark.createDataFrame([("Acme", 2000, 2, 1, 1)], "product string, timestamp bigint, pageviewcount bigint, addtocartcount bigint, purchasecount bigint")
    writer = jobs.upsert_totals_writer(table)
    writer(batch, 7)
    writer(batch, 7)
    assert _table(spark, table) == [("Acme", 2000, 2, 1, 1)]


def test_landed_quarantine_equals_message_quarantine(spark, small_dir):
    from collections import Counter

    from clicktally.plans import queries

    table, checkpoint = fresh_dir(spark, "table"), fresh_dir(spark, "ck")
    serving_table.create_empty(spark, table, key=("product",), n_buckets=4)
    landed = f"{checkpoint}-landed"
    source = topic.stream_messages(spark, f"{small_dir}/topic_messages.parque[t]")
    jobs.start_totals_job(source, table, checkpoint, landed, trigger={"availableNow": True}).wait()
    got = Counter(map(tuple, jobs.read_quarantine(spark, landed).collect()))
    want = Counter(map(tuple, queries.message_quarantine(spark, small_dir).collect()))
    assert got == want


def test_microbatch_counts_have_no_memory(spark):
    landing, out, checkpoint = (fresh_dir(spark, x) for x in ("landing", "out", "ck"))
    expected = {
        0: [("Acme", 2000, 1, 1, 0), ("Bolt", 2500, 1, 0, 0)],
        1: [("Acme", 1000, 0, 0, 1), ("Cora", 3000, 0, 0, 0)],
        2: [("Acme", 2000, 1, 0, 0)],
    }
    from clicktally.operators import messages

    for batch in range(3):
        _land(spark, landing, [m for m in MESSAGES if m[0] == batch])
        events = messages.good_events(topic.stream_messages(spark, landing))
        jobs.microbatch_counts(events, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    got = {}
    for r in spark.read.parquet(out).collect():
        got.setdefault(r.batch_id, []).append((r.product, r.timestamp, r.pageviewcount, r.addtocartcount, r.purchasecount))
    assert {k: sorted(v) for k, v in got.items()} == expected


def test_resample_stream_emits_population_rows(spark):
    import time

    from clicktally.operators import generate
    from clicktally.schema import EVENT_SCHEMA

    population = spark.createDataFrame(
        [(i, "R", "page_view", " ", f"V{i}", "P", f"A{i % 3}", None) for i in range(20)], EVENT_SCHEMA
    )
    out, checkpoint = fresh_dir(spark, "out"), fresh_dir(spark, "ck")
    q = (
        generate.resample_stream(population, rows_per_second=10, seed=5)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime="1 second")
        .start(out)
    )
    deadline = time.time() + 60
    rows = []
    while time.time() < deadline:
        time.sleep(1)
        try:
            rows = spark.read.schema("seq bigint, timestamp bigint, referrer string, action string, previewspage string, visitor string, page string, product string, properties string").parquet(out).collect()
        except Exception:
            rows = []
        if len(rows) >= 10:
            break
    q.stop()
    assert len(rows) >= 10
    pop = {tuple(r)[1:] for r in population.collect()}
    assert all(tuple(r)[2:] in pop for r in rows)
    assert len({r.seq for r in rows}) == len(rows)


def test_log_counts_keep_their_state_on_disk_across_restarts(spark):
    landing, table, checkpoint, bad = (fresh_dir(spark, x) for x in ("landing", "table", "ck", "bad"))
    serving_table.create(spark, table, spark.createDataFrame([("Bolt", 5, 7, None, 0)], serving_table.COUNTS_SCHEMA))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    # Made-up log lines; the last of them has too few fields.
    lines = ["1000,R,page_view, ,V,P,Acme,", "1000,R,purchase, ,V,P,Acme,", "2000,R,page_view, ,V,P,,", "1000,R"]
    for expected in ([("Acme", 1000, 1, 0, 1)], [("Acme", 1000, 2, 0, 2)]):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode("append").text(landing)
        run = jobs.start_log_counts_job(
            jobs.stream_log_files(spark, landing), table, checkpoint, bad, {"availableNow": True}, expected_lines=2_600_000
        )
        run.wait()
        assert _table(spark, table) == [*expected, ("Bolt", 5, 7, None, 0)]
        state = run.totals.lastProgress["stateOperators"][0]
        assert any(name.startswith("rocksdb") for name in state["customMetrics"])
        assert state["numShufflePartitions"] == 6
        assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != jobs.ROCKSDB
    assert [r["reason"] for r in spark.read.parquet(f"{bad}/lines").collect()] == ["field_count"] * 2

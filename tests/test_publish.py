"""Publishing to topic folders: positions, keys, round trips."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from clicktally.functions import json_codec
from clicktally.operators import messages
from clicktally.plans import batch_jobs, queries
from clicktally.schema import EVENT_FIELDS
from clicktally.sources import click_log, topic
from clicktally.workspace import fresh_dir


def _consecutive(rows):
    by = {}
    for r in rows:
        by.setdefault(r.partition, []).append(r.offset)
    return all(sorted(v) == list(range(min(v), min(v) + len(v))) for v in by.values())


def test_publish_round_trip(spark, small_dir):
    events = queries.drop_malformed_rows(spark, small_dir)
    path = fresh_dir(spark, "topic")
    batch_jobs.publish_events(spark, events, "out", path, n_partitions=3)
    published = topic.read_messages(spark, path)
    rows = published.collect()
    assert len(rows) == events.count()
    assert all(r.key is None for r in rows) and _consecutive(rows)
    decoded = json_codec.decode(published).select(*[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS])
    assert Counter(map(tuple, decoded.collect())) == Counter(map(tuple, events.collect()))


def test_replay_offsets_follow_send_time(spark, small_dir):
    rows = queries.replay_log_to_topic(spark, small_dir).orderBy("offset").collect()
    good = queries.drop_malformed_rows(spark, small_dir).count()
    assert len(rows) == good and _consecutive(rows)
    times = [json_codec_time(r.value) for r in rows]
    assert times == [1_772_323_200_000 + 1000 * i for i in range(good)]


def json_codec_time(value: bytes) -> int:
    import json

    return json.loads(value.decode("utf-8"))["timestamp"]


def test_routed_publish_puts_keys_in_their_partition(spark, small_dir):
    path = fresh_dir(spark, "routed")
    source = topic.read_messages(spark, f"{small_dir}/topic_messages.parquet")
    batch_jobs.routed_publish(spark, source, path)
    out = topic.read_messages(spark, path)
    rows = out.withColumn("target", messages.key_partition(F.col("key"), 50)).collect()
    assert len(rows) == source.filter(F.col("value").isNotNull()).count()
    assert all(r.target is None or r.target == r.partition for r in rows)
    assert all(0 <= r.partition < 50 for r in rows) and _consecutive(rows)


def test_key_routing_rules(spark):
    # Made-up keys: 8-byte big-endian integers, a short key and a huge one.
    keys = [(-7).to_bytes(8, "big", signed=True), (123).to_bytes(8, "big", signed=True), b"123", (2**40).to_bytes(8, "big"), None]
    df = spark.createDataFrame([(k,) for k in keys], "key binary")
    got = [r.p for r in df.select(messages.key_partition(F.col("key"), 50).alias("p")).collect()]
    assert got == [43, 23, None, None, None]


def test_csv_sink_round_trip(spark, small_dir):
    events = queries.drop_malformed_rows(spark, small_dir)
    path = fresh_dir(spark, "log")
    batch_jobs.write_log(events, path)
    back = click_log.good_events(click_log.read_log_files(spark, path))
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, events.collect()))

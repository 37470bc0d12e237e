"""Laws of jobs whose output SQL cannot state exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicktally.operators import counts, messages
from clicktally.plans import batch_jobs, queries
from clicktally.sources import click_log, topic
from clicktally.workspace import fresh_dir


def test_reloading_log_files_replaces_their_rows(spark, small_dir):
    log = click_log.read_log_table(spark, os.path.join(small_dir, "click_log.parquet"))
    table, quarantine = fresh_dir(spark, "events"), fresh_dir(spark, "q")
    batch_jobs.log_to_event_table(spark, log, table, quarantine)
    first = batch_jobs.read_log_event_table(spark, table).count()
    batch_jobs.log_to_event_table(spark, log, table, quarantine)
    assert batch_jobs.read_log_event_table(spark, table).count() == first


def test_topic_landing_stores_each_message_once(spark, small_dir):
    msgs = topic.read_messages(spark, os.path.join(small_dir, "topic_messages.parquet"))
    table, quarantine = fresh_dir(spark, "events"), fresh_dir(spark, "q")
    half = msgs.filter(F.col("offset") % 2 == 0)
    batch_jobs.topic_to_event_table(spark, half, table, quarantine)
    batch_jobs.topic_to_event_table(spark, msgs, table, quarantine)
    batch_jobs.topic_to_event_table(spark, msgs, table, quarantine)
    landed = batch_jobs.read_topic_event_table(spark, table)
    good = messages.good_events(msgs).count()
    assert landed.count() == good
    assert landed.select("topic", "partition", "offset").distinct().count() == good


def test_published_stream_agrees_with_batch_totals(spark, small_dir):
    stream = {r.product: tuple(r)[2:] for r in queries.publish_and_stream_consistency(spark, small_dir).collect()}
    batch = {r.product: tuple(r)[2:] for r in queries.product_totals_from_log(spark, small_dir).collect()}
    assert stream == batch


def test_lag_quantiles_within_rank_error(spark, small_dir):
    events = messages.good_events(topic.read_messages(spark, os.path.join(small_dir, "topic_messages.parquet")))
    got = {(r.topic, r.partition): r for r in messages.ingest_lag_quantiles(events).collect()}
    append_ms = F.floor(F.unix_micros("append_time") / 1000).cast("bigint")
    lags = events.filter(F.col("timestamp") != 0).select("topic", "partition", (append_ms - F.col("timestamp")).alias("lag"))
    by_part: dict = {}
    for r in lags.collect():
        by_part.setdefault((r.topic, r.partition), []).append(r.lag)
    for part, values in by_part.items():
        values.sort()
        n = len(values)
        assert got[part].n == n
        for q, v in ((0.5, got[part].p50), (0.9, got[part].p90), (0.99, got[part].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r / n - q) for r in ranks) <= 0.01


def test_heavy_hitters_meet_the_bounds(spark, small_dir):
    events = messages.good_events(topic.read_messages(spark, os.path.join(small_dir, "topic_messages.parquet")))
    views = events.filter((F.col("action") == "page_view") & F.col("product").isNotNull())
    exact = {r.product: r["count"] for r in views.groupBy("product").count().collect()}
    total = sum(exact.values())
    got = {r.product: r.est_pageviews for r in messages.top_page_viewed(events).collect()}
    for product, n in exact.items():
        if n > 0.01 * total:
            assert product in got
        if n <= 0.005 * total:
            assert product not in got
    for product, est in got.items():
        assert abs(est - exact[product]) <= 0.001 * total


def test_approx_distinct_visitors_error(spark, small_dir):
    events = queries.drop_malformed_rows(spark, small_dir)
    exact = {r.product: r.visitors for r in counts.distinct_visitors_by_product(events).collect()}
    for r in counts.approx_distinct_visitors_by_product(events).collect():
        assert abs(r.visitors_approx - exact[r.product]) <= max(10, 0.1 * exact[r.product])


def test_topic_landing_stream_survives_replay_and_restart(spark, small_dir):
    msgs = topic.read_messages(spark, os.path.join(small_dir, "topic_messages.parquet"))
    landing, table, quarantine = (fresh_dir(spark, x) for x in ("landing", "events", "q"))
    checkpoint = fresh_dir(spark, "ck")
    for wave in (0, 1):
        msgs.filter(F.col("offset") % 2 == wave).write.mode("append").parquet(landing)
        batch_jobs.start_topic_landing_job(
            topic.stream_messages(spark, landing), table, quarantine, checkpoint, trigger={"availableNow": True}
        ).awaitTermination()
    # Replaying the whole topic as one more load changes nothing.
    batch_jobs.topic_to_event_table(spark, msgs, table, quarantine, load_id="replay")
    landed = batch_jobs.read_topic_event_table(spark, table)
    good = messages.good_events(msgs).count()
    assert landed.count() == good
    assert landed.select("topic", "partition", "offset").distinct().count() == good

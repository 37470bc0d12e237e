"""Inputs at the edges of the shared parsing rules, and jobs that run again."""

from __future__ import annotations

import pytest
from frames import log_frame
from pyspark.sql import functions as F

from clicktally.functions import csv_line, json_codec
from clicktally.operators import counts, generate, messages
from clicktally.plans import batch_jobs, queries
from clicktally.sinks import serving_table
from clicktally.workspace import fresh_dir

DAY = 86_400_000


def line(time, product="P", action="page_view") -> str:
    return f"{time},r,{action}, ,Visitor-1,Page-1,{product},item"


def test_integers_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("1000",), ("1000\n",), ("1000\r",), ("+7",)], "t string")
    assert [r[0] for r in texts.select(csv_line.parse_long(F.col("t"))).collect()] == [1000, None, None, 7]


def test_only_trailing_commas_are_removed(spark):
    texts = spark.createDataFrame([("a,b,\r",), ("a,b,,",)], "t string")
    assert [r[0] for r in texts.select(csv_line.split_on_every_comma(F.col("t"))).collect()] == [["a", "b", "\r"], ["a", "b"]]


def test_payloads_with_text_after_the_object(spark):
    payloads = {  # deliberately broken payloads, made up for the test
        '{"timestamp":1,"product":"a"}': None, '{"timestamp":1}]': "not_json", '{"timestamp":1}] junk': "not_json",
        '{"timestamp":1}] [{"timestamp":1}': "not_json", "": "not_json", '{"timestamp":"12\\n"}': "bad_timestamp", "null": "not_object",
    }
    rows = [("t", 0, i, None, bytearray(p.encode()), None, 0) for i, p in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestampType int")
    found = {r["offset"]: r["reason"] for r in messages.decoded(frame).select("offset", "reason").collect()}
    assert [found[i] for i in range(len(payloads))] == list(payloads.values())


def test_long_keys_have_no_partition(spark):
    keys = spark.createDataFrame([(bytearray(b"\0" * 7 + b"\x07"),), (bytearray(b"\xff" * 12),), (None,)], "k binary")
    assert [r[0] for r in keys.select(messages.key_partition(F.col("k"), 5)).collect()] == [2, None, None]


def test_earliest_time_has_a_day(spark):
    events = queries.click_log.good_events(log_frame(spark, [line(-(2**63)), line(5)]))
    assert counts.activity_by_product_per_day(events).count() == 2


def test_corrected_files_replace_their_rows(spark):
    table, quarantine = fresh_dir(spark, "events"), fresh_dir(spark, "q")
    load = lambda lines, name: batch_jobs.log_to_event_table(spark, log_frame(spark, lines, name), table, quarantine)
    load([line(5), line(DAY + 5), "bad"], "2026-02-01")
    load([line(7)], "9")
    load([line(6)], "2026-02-01")
    found = sorted(map(tuple, batch_jobs.read_log_event_table(spark, table).select("source_file", "timestamp").collect()))
    assert found == [("2026-02-01", 6), ("9", 7)]
    assert spark.read.parquet(f"{quarantine}/lines").where("reason is not null").count() == 0
    load([], "9")
    load(["bad"], "9")
    assert batch_jobs.read_log_event_table(spark, table).count() == 1


def test_files_are_applied_in_the_order_of_their_names(spark):
    table, quarantine = fresh_dir(spark, "daily"), fresh_dir(spark, "q")
    serving_table.create(spark, table, counts.activity_by_product(queries.click_log.good_events(log_frame(spark, []))))
    log = log_frame(spark, [line(5), line(5), "bad"], "9").union(log_frame(spark, [line(5)], "10"))
    for _ in range(2):
        assert batch_jobs.daily_batch_upsert_runs(spark, log, table, quarantine) == ["10", "9"]
        assert serving_table.read(spark, table).collect()[0]["pageviewcount"] == 2
        assert spark.read.parquet(f"{quarantine}/lines").where("reason is not null").count() == 1


def test_strict_jobs_hide_no_other_failure(spark):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        queries._run_expecting_failure(lambda: spark.read.parquet(fresh_dir(spark, "nothing")), "a job without input")


def test_stream_totals_need_a_time(spark):
    table = fresh_dir(spark, "stream-table")
    serving_table.create_empty(spark, table)
    rows = spark.createDataFrame([("p", None, 1, 0, 0)], serving_table.COUNTS_SCHEMA)
    with pytest.raises(serving_table.KeyViolation):
        serving_table.upsert(spark, table, rows, key=("product",))
    assert serving_table.read(spark, table).count() == 0


def test_clock_is_the_same_in_any_block_size(spark):
    clock = lambda rows: [tuple(r) for r in generate.running_clock(spark, 1000, 0, 480, 200, 1, block_rows=rows).orderBy("seq").collect()]
    assert clock(64) == clock(10_000)

"""JSON payload decoding and encoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktally.functions import json_codec
from clicktally.operators import messages
from clicktally.schema import EVENT_FIELDS
from clicktally.sources import click_log
from frames import log_frame

# Payloads made up for the test, with the expected decoded time or reason.
CASES = [
    ('{"timestamp":1,"product":"Acme"}', 1, None),
    ('{"timestamp":"12","product":"Acme"}', 12, None),
    ('{"product":"Acme"}', 0, None),
    ('{"timestamp":null,"product":"Acme"}', 0, None),
    ('{"timestamp":"-7","product":"Acme"}', -7, None),
    (' { "product" : "A\\u00e9" , "timestamp" : 5 } ', 5, None),
    ('{"timestamp":"zz","product":"Acme"}', None, "bad_timestamp"),
    ('{"timestamp":true}', None, "bad_timestamp"),
    ('{"timestamp":99999999999999999999}', None, "bad_timestamp"),
    ('{"timestamp":"99999999999999999999"}', None, "bad_timestamp"),
    ('{"timestamp":1,"extra":1}', None, "unknown_key"),
    ('{"Timestamp":1}', None, "unknown_key"),
    ('{"timestamp":1,"referrer":{"a":1}}', None, "bad_field"),
    ('{"timestamp":1,"page":[1]}', None, "bad_field"),
    ("{bad", None, "not_json"),
    ('{"timestamp":1', None, "not_json"),
    ('{"timestamp":1} x', None, "not_json"),
    ('{"timestamp":1}{"product":"A"}', None, "not_json"),
    ('{"timestamp":1},{"product":"A"}', None, "not_json"),
    ('{"timestamp":1},{"end_of_payload":""}] x', None, "not_json"),
    ("{'timestamp':1}", None, "not_json"),
    ('{"timestamp":1,"product":"[Refill]"}', 1, None),
    ('{"timestamp":"0012"}', 12, None),
    ("null", None, "not_object"),
    ("[1,2]", None, "not_object"),
    (None, None, "null_value"),
]


def _decode(spark, payloads):
    df = spark.createDataFrame(
        [(i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)], "i int, value binary"
    )
    return json_codec.decode(df).orderBy("i").collect()


def test_decode_cases(spark):
    rows = _decode(spark, [c[0] for c in CASES])
    for (payload, ts, reason), row in zip(CASES, rows):
        assert row.reason == reason, payload
        if reason is None:
            assert row.event.timestamp == ts, payload
        else:
            assert row.event is None, payload
    assert rows[5].event.product == "Aé"


def test_strict_decode_fails_on_any_bad_payload(spark):
    df = spark.createDataFrame(
        [("t", 0, i, None, p.encode(), None, 0) for i, p in enumerate(['{"timestamp":1}', "{bad"])],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestampType int",
    )
    with pytest.raises(Exception, match="bad payload"):
        messages.strict(df).select("product").count()


def test_encode_then_decode_gives_events_back(spark):
    lines = [
        '1000,Bing,purchase, ,Visitor-2,Page-2,Acme,"Gum, ""Mint"""',
        "3000,Bing,page_view, ,Visitor-5,Page-5,Cora ,",
        "4000,Bing,page_view, ,Visitor-6,Page-6,,Müsli \\ tab\t",
    ]
    events = click_log.good_events(log_frame(spark, lines))
    encoded = events.select(json_codec.encode().alias("value"))
    text = encoded.first().value.decode("utf-8")
    assert text.startswith('{"timestamp":1000,"referrer":"Bing"')
    decoded = json_codec.decode(encoded).select("reason", *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS])
    assert all(r.reason is None for r in decoded.collect())
    assert sorted(map(tuple, decoded.drop("reason").collect()), key=str) == sorted(map(tuple, events.collect()), key=str)


def test_unknown_keys_can_be_passed_over(spark):
    payloads = ['{"timestamp":1,"x":{"y":[1]}}', '{"timestamp":"zz","x":1}', '{"x":1,"page":[1]}', '{"x":"[","product":"a"}', "{"]  # made up
    values = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "i int, value binary")
    rows = json_codec.decode(values, ignore_unknown=True).orderBy("i").collect()
    assert [r["reason"] for r in rows] == [None, "bad_timestamp", "bad_field", None, "not_json"]
    assert (rows[0]["event"]["timestamp"], rows[3]["event"]["product"]) == (1, "a")

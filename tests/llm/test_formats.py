"""Chat transcripts and web archives: exact round trips, on small and odd rows."""

from __future__ import annotations

import gzip
import os

from clicktally.llm import chat, web_archive
from pyspark.sql import functions as F


def test_events_fold_to_final_messages(spark):
    events = [  # a chat made up for the test
        (1, 1, 0, "open", "user", "Hi"), (1, 2, 0, "delta", "user", " there"), (1, 2, 0, "delta", "user", " there"),
        (1, 3, 1, "open", "assistant", None), (1, 4, 1, "delta", "assistant", "draft"), (1, 5, 1, "regenerate", "assistant", None),
        (1, 6, 1, "delta", "assistant", "final "), (1, 7, 1, "delta", "assistant", "answer"),
        (1, 8, 2, "open", "user", "old"), (1, 9, 2, "edit", "user", "new"),
        (2, 1, 0, "delta", None, "no head"), (None, 1, 0, "open", "tool", None),
    ]
    frame = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    found = {(r["conv_id"], r["message"]): (r["role"], r["text"]) for r in chat.fold(frame).collect()}
    assert found == {(1, 0): ("user", "Hi there"), (1, 1): ("assistant", "final answer"), (1, 2): ("user", "new"), (2, 0): ("", "no head"), (None, 0): ("tool", "")}


def test_transcripts_read_back_exactly(spark):
    tricky = ["", "\\", "\\\\### ", "### Assistant:\nx\n</turn>\n", "\n</turn>\n", "a\r\nb\n", "\\n </turn", "😀 é"]  # made up for the test
    roles = ["user", "assistant", "system", "tool", "User", "", "a:b\nc", "@x"]
    messages = [(i % 3, i, roles[i % len(roles)], tricky[(i // 2) % len(tricky)]) for i in range(48)]
    rendered = chat.render(spark.createDataFrame(messages, "conv_id long, message long, role string, text string"))
    read = rendered.select("conv_id", chat.turns(chat.formatted(F.col("segments"))).alias("turns"), chat.loss_text(F.col("segments")).alias("loss")).collect()
    for r in read:
        own = [(role, text) for c, _, role, text in messages if c == r["conv_id"]]
        assert [(t["role"], t["text"]) for t in r["turns"]] == own
        assert r["loss"] == "".join(text for role, text in own if role == "assistant")


def test_archives_convert_and_read_back(spark, scratch):
    http = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n"
    page = lambda body: http % len(body) + body
    contents = [page("é\n\r\n\r\nWARC/1.1\r\n".encode()), page(b""), page(b"same"), page(b"same"), b"no header", page(b"")]
    stamp = "2001020304050"
    first = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 2\n1\n"
    for i, c in enumerate(contents[:3]):
        first += b"\nhttp://a/%d 1.2.3.4 %s%d text/html %d\n" % (i, stamp.encode(), i, len(c)) + c
    second = b"filedesc://b.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 b.arc 2\n2\n"
    for i, c in enumerate(contents[3:], 3):
        second += b"\nhttp://a/%d 1.2.3.4 %s%d text/html 200 - - 0 b.arc %d\n" % (i, stamp.encode(), i, len(c)) + c
    second += b"\nhttp://a/cut 1.2.3.4 20010203040509 text/html 200 - - 0 b.arc 999\nHTTP/1.1 200 OK\r\n\r\nhalf"
    files = spark.createDataFrame([(bytearray(first),), (bytearray(second),)], "value binary").selectExpr("string(value) value")
    files.repartition(2).write.text(os.path.join(scratch, "arc"), compression="gzip")
    web_archive.convert(spark, os.path.join(scratch, "arc"), os.path.join(scratch, "warc"))
    captures = {r["uri"]: r for r in web_archive.read_arc(spark, os.path.join(scratch, "arc")).collect()}
    records = {r["uri"]: r for r in web_archive.read_warc(spark, os.path.join(scratch, "warc")).collect()}
    assert len(records) == len(captures) == 7
    kinds = {uri[9:]: r["type"] for uri, r in records.items()}
    assert kinds == {"0": "response", "1": "response", "2": "response", "3": "revisit", "4": "resource", "5": "revisit", "cut": "response"}
    assert records["http://a/3"]["refers_to"] == records["http://a/2"]["record_id"]
    for uri, r in records.items():
        assert (r["payload_digest"], r["payload_bytes"], r["date"]) == tuple(captures[uri][c] for c in ("payload_digest", "payload_bytes", "date"))
        assert r["type"] == "revisit" or r["payload"] == captures[uri]["payload"]
    assert [u for u, c in captures.items() if c["truncated"]] == ["http://a/cut"]


def test_damaged_archives_keep_their_other_records():
    # Headers and files corrupted on purpose for the test.
    record = lambda uri, date, body: b"%s 1.2.3.4 %s text/html %d\n%s\n" % (uri, date, len(body), body)
    arc = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain\nx 0 Made\n\n"
    arc += record(b"http://a/0", b"200102030405", b"short date") + record(b"http://a/1", b"-", b"no date") + record(b"http://a/2", b"20020203040506", b"good")
    found = [(c["uri"][9:], c["date"], c["payload"]) for c in web_archive.arc_captures(arc, "a")]
    assert found == [("0", "2001-02-03T04:05:00Z", b"short date"), ("1", "2001-02-03T04:05:06Z", b"no date"), ("2", "2002-02-03T04:05:06Z", b"good")]

    warc = b"".join(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %s\r\n\r\n%s\r\n\r\n" % r for r in [(b"many", b"a\r\n\r\nb"), (b"4", b"good"), (b"", b"last")])
    assert [r["payload"] for r in web_archive.warc_records(warc, "w")] == [b"a\r\n\r\nb", b"good", b"last\r\n\r\n"]

    parts = [os.urandom(100_000), b"b" * 300_000, b""]
    packed = [gzip.compress(part) for part in parts]
    assert web_archive.unpacked(b"".join(packed) + b"trailing bytes") == b"".join(parts)
    assert web_archive.unpacked(packed[1] + packed[1][:5] + b"damaged" + packed[2] + packed[1]) == parts[1] * 2
    assert web_archive.unpacked(packed[0][:90_000]) == parts[0][: len(web_archive.unpacked(packed[0][:90_000]))] != b""


def test_size_of_a_revisit_needs_no_http_length(spark, scratch):
    body = b"HTTP/1.1 200 OK\r\n\r\nsame"
    arc = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 2\n1\n"
    for i in range(2):
        arc += b"\nhttp://a/%d 1.2.3.4 2001020304050%d text/html %d\n" % (i, i, len(body)) + body
    spark.createDataFrame([(arc.decode(),)], "value string").write.text(os.path.join(scratch, "arc"))
    web_archive.convert(spark, os.path.join(scratch, "arc"), os.path.join(scratch, "warc"))
    found = web_archive.read_warc(spark, os.path.join(scratch, "warc")).collect()
    assert sorted((r["type"], r["payload_bytes"]) for r in found) == [("response", 4), ("revisit", 4)]

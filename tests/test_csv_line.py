"""CSV line parsing: hand-written cases, odd rows, and a brute-force check."""

from __future__ import annotations

import csv
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktally.functions import csv_line
from clicktally.schema import EVENT_FIELDS
from clicktally.sources import click_log
from frames import log_frame

LINES = [
    "1000,Google,page_view, ,Visitor-1,Page-1,Acme,Soap",
    '1000,Bing,purchase, ,Visitor-2,Page-2,Acme,"Gum, Mint"',
    "2000,Bing,page_view, ,Visitor-3,Page-3,Bolt",
    "2000,Bing,page_view, ,Visitor-3,Page-3,Bolt,Tea,extra",
    "abc,Bing,page_view, ,Visitor-4,Page-4,Bolt,Tea",
    ",Bing,page_view, ,Visitor-4,Page-4,Bolt,Tea",
    "3000,Bing,page_view, ,Visitor-5,Page-5,Cora,",
    "4000,Bing,page_view, ,Visitor-6,Page-6,,Müsli",
]


def test_good_lines_are_kept_typed(spark):
    rows = click_log.good_events(log_frame(spark, LINES)).collect()
    assert [r.timestamp for r in rows] == [1000, 1000, 3000, 4000]
    assert rows[1].properties == "Gum, Mint"
    assert rows[2].properties is None
    assert rows[3].product is None and rows[3].properties == "Müsli"
    assert rows[0].previewspage == " "


def test_bad_lines_have_reasons(spark):
    odd = LINES + [
        '5000,Bing,page_view, ,Visitor-7,Page-7,Acme,"open',
        '5000,Bing,page_view, ,Visitor-7,Page-7,Acme,"closed"tail',
        "",
        "99999999999999999999,Bing,page_view, ,Visitor-8,Page-8,Acme,Soap",
        "+12,Bing,page_view, ,V,P,Acme,Soap",
    ]
    bad = {r.line: (r.reason, r.n_fields) for r in click_log.bad_lines(log_frame(spark, odd)).collect()}
    assert bad[LINES[2]] == ("field_count", 7)
    assert bad[LINES[3]] == ("field_count", 9)
    assert bad[LINES[4]] == ("timestamp", 8)
    assert bad[LINES[5]] == ("timestamp", 8)
    assert bad[odd[8]][0] == "quoting"
    assert bad[odd[9]][0] == "quoting"
    assert bad[odd[11]] == ("timestamp", 8)
    assert "" not in bad
    assert odd[12] not in bad


def test_strict_reader_fails_even_for_a_count(spark):
    with pytest.raises(Exception, match="bad click log line"):
        click_log.strict_events(log_frame(spark, LINES)).count()
    with pytest.raises(Exception, match="bad click log line"):
        click_log.strict_events(log_frame(spark, LINES)).select("product").collect()
    good_only = [LINES[0], LINES[1], ""]
    assert click_log.strict_events(log_frame(spark, good_only)).count() == 2


def test_typed_projection_fails_on_bad_time(spark):
    scanned = click_log.scan_fields(log_frame(spark, LINES))
    with pytest.raises(Exception, match="not a 64-bit integer"):
        click_log.typed_projection(scanned).select("product").count()


def test_scan_pads_and_truncates(spark):
    rows = click_log.scan_fields(log_frame(spark, LINES + [""])).collect()
    assert len(rows) == len(LINES)
    assert rows[2].properties is None and rows[2].product == "Bolt"
    assert rows[3].properties == "Tea"
    assert rows[4].timestamp == "abc"


def test_split_rule_ignores_quotes(spark):
    rows = click_log.split_rule_events(log_frame(spark, LINES + ["", ",,,,,,,,"])).collect()
    kept = [(r.timestamp, r.visitor) for r in rows]
    assert kept == [(1000, "Visitor-1"), (None, "Visitor-4"), (None, "Visitor-4"), (4000, "Visitor-6")]


def test_good_lines_agree_with_python_csv(spark, small_dir):
    """Brute force: every good line's fields equal Python's csv reader's."""
    log = click_log.read_log_table(spark, os.path.join(small_dir, "click_log.parquet"))
    parsed = click_log.with_parse(log).select("line", "p").collect()
    checked = 0
    for row in parsed:
        if row.p.reason is not None:
            continue
        fields = next(csv.reader([row.line], strict=True))
        assert len(fields) == 8
        mine = [row.p.ts] + [getattr(row.p.fields, n) for n in EVENT_FIELDS[1:]]
        assert mine[0] == int(fields[0])
        for got, want in zip(mine[1:], fields[1:]):
            assert got == (want if want != "" else None) or (got == "" and want == "")
        checked += 1
    assert checked > 1000


text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\n\r"), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), text), min_size=7, max_size=7), st.integers(-(2**63), 2**63 - 1))
def test_format_then_parse_round_trip(spark, fields, ts):
    row = [ts] + fields
    df = spark.createDataFrame([tuple(row)], "timestamp bigint, " + ", ".join(f"{n} string" for n in EVENT_FIELDS[1:]))
    line = df.select(csv_line.format_line(*[F.col(n) for n in EVENT_FIELDS]).alias("line")).first().line
    back = click_log.good_events(log_frame(spark, [line])).collect()
    assert len(back) == 1
    assert list(back[0]) == row


def test_very_long_fields_parse(spark):
    # Made-up lines with 100,000-character fields, one closed and one left open.
    long_field = '"' + ("x" * 2000 + '""') * 50 + '"'
    lines = ["1,R,page_view, ,V,P,A," + long_field, '1,R,page_view, ,V,P,A,"' + "y" * 100_000]
    good = click_log.good_events(log_frame(spark, lines)).collect()
    assert len(good) == 1 and len(good[0].properties) == 100_050
    bad = click_log.bad_lines(log_frame(spark, lines)).collect()
    assert [(r.reason, r.n_fields) for r in bad] == [("quoting", 8)]

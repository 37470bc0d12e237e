"""Counting operators on hand-written events, and plan shape."""

from __future__ import annotations

from clicktally.operators import counts
from clicktally.schema import EVENT_SCHEMA

# (offset, timestamp, product, action) of the hand-written stream case.
EVENTS = [
    (0, 2000, "Acme", "page_view"),
    (1, 2000, "Acme", "add_to_cart"),
    (2, 2500, "Bolt", "page_view"),
    (3, 1000, "Acme", "purchase"),
    (4, 3000, "Cora", "signup"),
    (5, 2000, "Acme", "page_view"),
]


def events_frame(spark, rows=EVENTS):
    data = [(ts, "Ref", action, " ", "V", "P", product, None) for _, ts, product, action in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_activity_by_product_groups_exact_millisecond(spark):
    got = sorted(tuple(r) for r in counts.activity_by_product(events_frame(spark)).collect())
    assert got == [
        ("Acme", 1000, 0, 0, 1),
        ("Acme", 2000, 2, 1, 0),
        ("Bolt", 2500, 1, 0, 0),
        ("Cora", 3000, 0, 0, 0),
    ]


def test_actions_match_exactly_and_nulls_group(spark):
    rows = [(0, 5, None, "page_view"), (1, 5, None, "PAGE_VIEW"), (2, 5, "A", "page_view "), (3, 5, "A", None)]
    got = sorted((tuple(r) for r in counts.activity_by_product(events_frame(spark, rows)).collect()), key=str)
    assert got == sorted([(None, 5, 1, 0, 0), ("A", 5, 0, 0, 0)], key=str)


def test_per_day_floors_negative_times(spark):
    rows = [(0, -1, "A", "page_view"), (1, 86_400_000, "A", "page_view"), (2, 0, "A", "purchase")]
    got = sorted(tuple(r) for r in counts.activity_by_product_per_day(events_frame(spark, rows)).collect())
    assert got == [("A", -86_400_000, 1, 0, 0), ("A", 0, 0, 0, 1), ("A", 86_400_000, 1, 0, 0)]


def test_totals_rates_and_top(spark):
    totals = counts.product_totals(events_frame(spark))
    by = {r.product: tuple(r)[1:] for r in totals.collect()}
    assert by["Acme"] == (4, 2, 1, 1)
    rates = {r.product: (r.cart_rate, r.purchase_rate) for r in counts.conversion_rates(totals).collect()}
    assert rates["Acme"] == (0.5, 1.0)
    assert rates["Cora"] == (None, None)
    top = [tuple(r) for r in counts.top_products_by_page_views(totals).collect()]
    assert top[0] == (1, "Acme", 2) and top[1] == (2, "Bolt", 1)


def test_distinct_visitors_exact_and_approximate(spark):
    data = [(1, "R", "page_view", " ", f"V{i % 50}", "P", "A", None) for i in range(400)]
    df = spark.createDataFrame(data, EVENT_SCHEMA)
    exact = counts.distinct_visitors_by_product(df).first()
    assert (exact.events, exact.visitors) == (400, 50)
    approx = counts.approx_distinct_visitors_by_product(df).first()
    assert approx.events == 400 and abs(approx.visitors_approx - 50) <= 5


def test_plan_has_one_exchange_and_no_python(spark):
    plan = counts.activity_by_product(events_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan

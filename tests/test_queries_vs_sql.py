"""Every query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import pytest

from clicktally.plans import queries, reference_sql
from compare import compare

NAMES = sorted(n for n in reference_sql.ALL if hasattr(queries, n))
ORDERED = {"serving_product_history", "preview_rows", "top_products_by_page_views"}


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, small_dir, name):
    df = getattr(queries, name)(spark, small_dir)
    problems = compare(df, small_dir, reference_sql.ALL[name], ordered=name in ORDERED)
    assert not problems, problems


def test_read_back_keeps_products_together_in_time_order(spark, small_dir):
    rows = queries.serving_table_read_back(spark, small_dir).collect()
    seen, last = set(), None
    for r in rows:
        if last is not None and r.product != last.product:
            assert r.product not in seen
            seen.add(last.product)
        elif last is not None:
            assert r.timestamp > last.timestamp
        last = r

"""Batch counts over typed click events.

Every function takes a DataFrame of typed events (the eight event fields,
such as ``click_log.good_events`` returns) and declares one aggregation;
Spark plans each as partial aggregation, one hash exchange on the group
key, and final aggregation.  A null key is its own group everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.counting import action_counts, count_names, event_count, utc_day


def activity_by_product(events: DataFrame) -> DataFrame:
    """Page views, add-to-carts and purchases per (product, exact millisecond)."""
    return events.groupBy("product", "timestamp").agg(*action_counts())


def activity_by_product_per_day(events: DataFrame) -> DataFrame:
    """The three counts per product and UTC day (epoch ms floored to the day)."""
    day = utc_day(F.col("timestamp")).alias("day")
    return events.groupBy(F.col("product"), day).agg(*action_counts())


def product_totals(events: DataFrame) -> DataFrame:
    """All-time events and action counts per product."""
    return events.groupBy("product").agg(event_count(), *action_counts())


def activity_by(events: DataFrame, column: str) -> DataFrame:
    """Events and action counts per value of ``column`` (referrer, page, ...)."""
    return events.groupBy(column).agg(event_count(), *action_counts())


def visitor_activity(events: DataFrame) -> DataFrame:
    """Per visitor: events, action counts and distinct non-null products.

    Two aggregations instead of ``count(DISTINCT)``: first per (visitor,
    product) with partial counts, which collapses a crawler's many lines
    map-side, then per visitor over those pairs.
    """
    pairs = events.groupBy("visitor", "product").agg(event_count(), *action_counts())
    names = count_names()
    return pairs.groupBy("visitor").agg(
        F.sum("events").cast("bigint").alias("events"),
        *[F.sum(n).cast("bigint").alias(n) for n in names],
        F.count("product").cast("bigint").alias("distinct_products"),
    )


def distinct_visitors_by_product(events: DataFrame) -> DataFrame:
    """Exact distinct non-null visitors and all events per product.

    Written as two aggregations instead of ``count(DISTINCT)``: first
    (product, visitor) pairs with their line counts, which collapses
    repeated lines map-side, then a count of pairs per product.  A hot
    product's pairs are spread by the first shuffle on (product, visitor).
    """
    pairs = events.groupBy("product", "visitor").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("product").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("visitor").cast("bigint").alias("visitors"),
    )


def approx_distinct_visitors_by_product(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per product, exact events.

    The sketch has a fixed size per product, so the shuffle carries one
    small sketch per (map task, product) whatever the log size, and repeated
    lines do not change it.  ``rsd`` 0.02 keeps nearly every product within
    a few percent of the exact count.
    """
    return events.groupBy("product").agg(
        event_count(),
        F.approx_count_distinct("visitor", rsd).cast("bigint").alias("visitors_approx"),
    )


def conversion_rates(totals: DataFrame) -> DataFrame:
    """Cart rate (add-to-carts per page view) and purchase rate per product."""
    return totals.filter(F.col("product").isNotNull()).select(
        "product",
        "pageviewcount",
        "addtocartcount",
        "purchasecount",
        F.when(F.col("pageviewcount") != 0, F.col("addtocartcount") / F.col("pageviewcount"))
        .cast("double")
        .alias("cart_rate"),
        F.when(F.col("addtocartcount") != 0, F.col("purchasecount") / F.col("addtocartcount"))
        .cast("double")
        .alias("purchase_rate"),
    )


def top_products_by_page_views(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most page views, ties broken by product bytes.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition, so no full sort of the totals happens.
    """
    top = (
        totals.filter(F.col("product").isNotNull())
        .select("product", "pageviewcount")
        .orderBy(F.col("pageviewcount").desc(), F.col("product").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("pageviewcount").desc(), F.col("product").asc()))
    return top.select(rank.cast("int").alias("rank"), "product", "pageviewcount")


def preview(counts: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` count rows by product (nulls first) then timestamp."""
    return counts.orderBy(F.col("product").asc_nulls_first(), F.col("timestamp").asc()).limit(n)


__all__ = [
    "activity_by",
    "activity_by_product",
    "activity_by_product_per_day",
    "approx_distinct_visitors_by_product",
    "conversion_rates",
    "count_names",
    "distinct_visitors_by_product",
    "preview",
    "product_totals",
    "top_products_by_page_views",
    "visitor_activity",
]

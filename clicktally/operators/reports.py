"""Data-quality and comparison reports across the log, the topic and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.functions.counting import action_counts, count_names
from clicktally.schema import ACTIONS


def log_file_summary(parsed: DataFrame) -> DataFrame:
    """Per source file: rows, good, bad and empty lines, and good-line time range.

    ``parsed`` is the log with its parse struct ``p``
    (``click_log.with_parse``).
    """
    reason = F.col("p.reason")
    good = reason.isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(good.cast("bigint")).alias("n_good"),
        F.sum((reason.isNotNull() & (reason != "empty")).cast("bigint")).alias("n_bad"),
        F.sum(F.coalesce(reason == "empty", F.lit(False)).cast("bigint")).alias("n_empty"),
        F.min(F.when(good, F.col("p.ts"))).alias("min_timestamp"),
        F.max(F.when(good, F.col("p.ts"))).alias("max_timestamp"),
    )


def _count_by(events: DataFrame, column: str, name: str) -> DataFrame:
    return events.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def _unknown(events: DataFrame) -> DataFrame:
    return events.filter(~F.coalesce(F.col("action").isin(*ACTIONS), F.lit(False)))


def unknown_actions(log_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Per action value that is not a known action (null included): counts in each source."""
    lines = _count_by(_unknown(log_events), "action", "n_lines").withColumnRenamed("action", "_a1")
    msgs = _count_by(_unknown(topic_events), "action", "n_messages").withColumnRenamed("action", "_a2")
    joined = lines.join(msgs, lines["_a1"].eqNullSafe(msgs["_a2"]), "full_outer")
    return joined.select(
        F.coalesce(F.col("_a1"), F.col("_a2")).alias("action"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
    )


def referrer_coverage(referrers: DataFrame, log_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Per distinct catalog referrer: log lines and topic events naming it (0 when none)."""
    catalog = referrers.select(F.col("line").alias("referrer")).distinct()
    lines = _count_by(log_events.filter(F.col("referrer").isNotNull()), "referrer", "n_lines")
    msgs = _count_by(topic_events.filter(F.col("referrer").isNotNull()), "referrer", "n_messages")
    return catalog.join(lines, "referrer", "left").join(msgs, "referrer", "left").select(
        "referrer",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
    )


def products_missing_from_catalog(brands: DataFrame, log_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Event products (non-null) that equal no catalog brand exactly, with counts."""
    catalog = brands.select(F.col("brand").alias("product")).filter(F.col("product").isNotNull()).distinct()
    lines = _count_by(log_events.filter(F.col("product").isNotNull()), "product", "n_lines")
    msgs = _count_by(topic_events.filter(F.col("product").isNotNull()), "product", "n_messages")
    both = lines.join(msgs, "product", "full_outer")
    return both.join(catalog, "product", "left_anti").select(
        "product",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint").alias("n_messages"),
    )


def brand_case_variants(brands: DataFrame) -> DataFrame:
    """Lower-case brand forms spelled two or more ways in the catalog.

    Two aggregations: distinct (form, spelling) pairs with line counts, then
    per form the sorted spellings; ``sort_array`` orders strings by their
    UTF-8 bytes.
    """
    pairs = (
        brands.filter(F.col("brand").isNotNull())
        .withColumn("brand_lower", F.lower(F.col("brand")))
        .groupBy("brand_lower", "brand")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        pairs.groupBy("brand_lower")
        .agg(F.sort_array(F.collect_list("brand")).alias("spellings"), F.sum("n").cast("bigint").alias("n_lines"))
        .filter(F.size("spellings") >= 2)
    )


def reconciliation(log_events: DataFrame, topic_events: DataFrame) -> DataFrame:
    """Per product (null included), the three counts from the log and from the topic."""
    log_side = log_events.groupBy("product").agg(*action_counts())
    log_side = log_side.select(
        F.col("product").alias("_p1"),
        F.col("pageviewcount").alias("log_pageviews"),
        F.col("addtocartcount").alias("log_addtocarts"),
        F.col("purchasecount").alias("log_purchases"),
    )
    topic_side = topic_events.groupBy("product").agg(*action_counts())
    topic_side = topic_side.select(
        F.col("product").alias("_p2"),
        F.col("pageviewcount").alias("topic_pageviews"),
        F.col("addtocartcount").alias("topic_addtocarts"),
        F.col("purchasecount").alias("topic_purchases"),
    )
    joined = log_side.join(topic_side, log_side["_p1"].eqNullSafe(topic_side["_p2"]), "full_outer")
    names = ["log_pageviews", "log_addtocarts", "log_purchases", "topic_pageviews", "topic_addtocarts", "topic_purchases"]
    return joined.select(
        F.coalesce(F.col("_p1"), F.col("_p2")).alias("product"),
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names],
    )


def merged_totals(served: DataFrame, events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Counts per product: from the batch table before the cutoff, from topic events at or after it.

    No event time is in both parts.  Null counts of the batch table add
    nothing.  Both parts are summed by product where they are read, and then
    together.
    """
    names = count_names()
    before = served.where(F.col("timestamp") < cutoff_ms).select("product", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])
    after = events.where(F.col("timestamp") >= cutoff_ms).groupBy("product").agg(*action_counts())
    return before.unionByName(after).groupBy("product").agg(*[F.sum(n).alias(n) for n in names])

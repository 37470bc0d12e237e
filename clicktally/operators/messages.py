"""Operators over topic messages.

Messages are decoded with :mod:`clicktally.functions.json_codec`; a
message's *arrival order* is (broker timestamp, partition, offset).  A
product's *first-seen* time is the payload time of its first counted
message in arrival order; it is taken with ``min_by`` over the arrival
struct, which is an ordinary partial aggregate, so batch and stream compute
it the same way and a late event never moves it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions import json_codec
from clicktally.functions.counting import action_counts, utc_day
from clicktally.operators.counts import activity_by_product
from clicktally.schema import EVENT_FIELDS, TEXT_FIELDS
from clicktally.functions.checks import raise_when


def decoded(messages: DataFrame) -> DataFrame:
    """Position, broker time (``append_time``), key, value, ``reason`` and ``event``."""
    base = messages.select(
        "topic", "partition", "offset", "key", "value", F.col("timestamp").alias("append_time")
    )
    return json_codec.decode(base)


def lenient(messages: DataFrame) -> DataFrame:
    """One row per message: its position and decoded event (null when bad)."""
    return decoded(messages).select("topic", "partition", "offset", "event")


def strict(messages: DataFrame) -> DataFrame:
    """Decoded events of a topic that must hold only good payloads.

    A bad payload raises an error naming its position, whichever columns
    are selected and even for a count.
    """
    rows = decoded(messages)
    message = F.concat(
        F.lit("bad payload at "),
        F.col("topic"),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("/"),
        F.col("offset").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    return rows.filter(raise_when(F.col("reason").isNotNull(), message)).select(
        *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]
    )


def good_events(messages: DataFrame) -> DataFrame:
    """Position, broker time and the eight fields of every good payload."""
    return (
        decoded(messages)
        .filter(F.col("reason").isNull())
        .select("topic", "partition", "offset", "append_time", *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS])
    )


def counted_events(messages: DataFrame) -> DataFrame:
    """Good payloads with a non-null product: the events the stream counts."""
    return good_events(messages).filter(F.col("product").isNotNull())


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message the stream cannot count, with its position and reason."""
    return quarantine_rows(decoded(messages))


def quarantine_rows(rows: DataFrame) -> DataFrame:
    """Quarantine rows of already decoded messages (see :func:`decoded`)."""
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("event.product").isNull(), F.lit(json_codec.NULL_PRODUCT)),
    )
    return rows.select("topic", "partition", "offset", "value", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def quarantine_by_hour(messages: DataFrame) -> DataFrame:
    """Messages the stream cannot count, per UTC hour of broker append time and reason.

    For alerting on producer breakage: a plain partial aggregation over
    (hour, reason), a handful of groups per hour.
    """
    rows = decoded(messages)
    reason = F.coalesce(F.col("reason"), F.when(F.col("event.product").isNull(), F.lit(json_codec.NULL_PRODUCT)))
    return (
        rows.select(F.date_trunc("hour", F.col("append_time")).alias("hour"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("hour", "reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"))
    )


def value_text(messages: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text, with its position and broker time."""
    return messages.select(
        "topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("value_text")
    )


_TWO_64 = 18446744073709551616
_TWO_63 = 9223372036854775808


def key_partition(key: Column, n_partitions: int) -> Column:
    """Target partition of an 8-byte big-endian signed key: key mod n, non-negative.

    Null for a null key, a key of any other length, or a value outside the
    32-bit signed range.
    """
    key = F.when(F.octet_length(key) == 8, key)
    unsigned = F.conv(F.hex(key), 16, 10).cast("decimal(20,0)")
    two_63 = F.lit(str(_TWO_63)).cast("decimal(20,0)")
    two_64 = F.lit(str(_TWO_64)).cast("decimal(21,0)")
    signed = F.when(unsigned >= two_63, unsigned - two_64).otherwise(unsigned)
    in_range = signed.between(-(2**31), 2**31 - 1)
    return F.when(in_range, F.pmod(signed.cast("bigint"), F.lit(n_partitions)).cast("int"))


def key_modulo_routing(messages: DataFrame, n_partitions: int = 50) -> DataFrame:
    return messages.select(
        "topic", "partition", "offset", "key", key_partition(F.col("key"), n_partitions).alias("target_partition")
    )


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Payload values carried by two or more messages, with where each first arrived.

    A plain aggregation on the value bytes: counts and ``min_by`` combine
    map-side, so even a value repeated by a third of all messages sends one
    partial row per map task through the shuffle.
    """
    arrival = F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))
    first = F.min_by(F.struct(F.col("partition"), F.col("offset")), arrival)
    return (
        messages.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_messages"), first.alias("_first"))
        .filter(F.col("n_messages") >= 2)
        .select(
            "value",
            "n_messages",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )


def _arrival() -> Column:
    return F.struct(F.col("append_time"), F.col("partition"), F.col("offset"))


def first_seen_totals(events: DataFrame) -> DataFrame:
    """Per product: first-seen payload time in arrival order and all-time counts.

    ``events`` has ``append_time``, ``partition``, ``offset`` and the event
    fields.  This is the running-totals aggregation; as a batch over the
    whole topic it rebuilds the stream serving table.
    """
    return events.groupBy("product").agg(
        F.min_by(F.col("timestamp"), _arrival()).alias("timestamp"), *action_counts()
    )


def late_events(events: DataFrame) -> DataFrame:
    """Per product, events whose time is before the product's first-seen time.

    Joins the events with the per-product first-seen table; Spark
    broadcasts that table when its estimated size allows and otherwise
    shuffles, with AQE splitting a hot product's partition.
    """
    first = events.groupBy("product").agg(F.min_by(F.col("timestamp"), _arrival()).alias("first_seen"))
    late = events.join(first, "product").filter(F.col("timestamp") < F.col("first_seen"))
    return late.groupBy("product", "first_seen").agg(
        F.count(F.lit(1)).cast("bigint").alias("late_events"), F.min("timestamp").alias("earliest")
    )


def offset_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offsets, gaps, broker time range, empty keys and values."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_offsets"),
        F.min("timestamp").alias("first_append"),
        F.max("timestamp").alias("last_append"),
        F.sum(F.col("key").isNull().cast("bigint")).alias("null_keys"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("null_values"),
    )


def ingest_lag_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (topic, partition): p50/p90/p99 of broker time minus payload time, in ms.

    ``percentile_approx`` keeps a fixed-size sketch per group (rank error
    about 1/accuracy), so the aggregation is partial and bounded in memory.
    Events with payload time 0 (no time in the payload) are left out.
    """
    append_ms = F.floor(F.unix_micros(F.col("append_time")) / 1000).cast("bigint")
    lagged = events.filter(F.col("timestamp") != 0).withColumn("lag_ms", append_ms - F.col("timestamp"))
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        lagged.groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q"))
        .select(
            "topic",
            "partition",
            "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def top_page_viewed(events: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Products whose page views exceed ``report_share`` of all page views.

    Counts are exact per-product sums, which combine map-side so the
    shuffle carries one row per (map task, product); the total is a single
    number fetched before the threshold is applied.  With the default
    share every product above 1% is reported and none at or below 0.5%.
    """
    views = events.filter((F.col("action") == "page_view") & F.col("product").isNotNull())
    per_product = views.groupBy("product").agg(F.count(F.lit(1)).cast("bigint").alias("est_pageviews"))
    total = per_product.agg(F.sum("est_pageviews")).first()[0] or 0
    return per_product.filter(F.col("est_pageviews") > F.lit(report_share * total))


def event_table(events: DataFrame) -> DataFrame:
    """Typed event rows with position, broker time and UTC event day."""
    day = utc_day(F.col("timestamp")).alias("event_day")
    return events.select(
        "topic", "partition", "offset", "append_time", day, "timestamp", *TEXT_FIELDS
    )


def counts_from_messages(messages: DataFrame) -> DataFrame:
    """Action counts per (product, payload millisecond) over good payloads."""
    return activity_by_product(good_events(messages))

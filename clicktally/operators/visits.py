"""What visitors do over time: visits split by pauses, what came of them, and who returns.

All go by event time, so late lines count in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.counting import action_counts, count_names, event_count, utc_week
from clicktally.schema import ADD_TO_CART, DAY_MS, PURCHASE

PAUSE_MS = 1_800_000


def _slot(pause_ms: int) -> list[Column]:
    """Time slot of ``pause_ms``; division rounds towards zero, so times before 1970 have slots of their own."""
    return [F.expr(f"timestamp div {int(pause_ms)}").alias("slot"), (F.col("timestamp") < 0).alias("early")]


def _visit_slots(events: DataFrame, pause_ms: int, *sums: Column) -> DataFrame:
    """``sums`` by visitor and time slot, with the slot's ``first`` and ``last`` time and its visit's ``session_start``.

    Events of one slot are always of one visit, so only the slots need to be
    put in order.  A crawler's millions of events thus reach the window as a
    few rows an hour.  Events without a visitor are left out.
    """
    slots = events.where(F.col("visitor").isNotNull()).groupBy("visitor", *_slot(pause_ms)).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), *sums
    )
    by_time = Window.partitionBy("visitor").orderBy("first")
    # As decimals, for the distance of two 64-bit times may need 65 bits.
    pause = F.col("first").cast("decimal(20,0)") - F.lag("last").over(by_time).cast("decimal(20,0)")
    begins = F.when(pause.isNull() | (pause > pause_ms), F.col("first"))
    return slots.withColumn("begins", begins).withColumn("session_start", F.last("begins", ignorenulls=True).over(by_time))


def sessions(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Each visitor's visits, separated by more than ``pause_ms`` without an event."""
    return _visit_slots(events, pause_ms, event_count(), *action_counts()).groupBy("visitor", "session_start").agg(
        F.max("last").alias("session_end"), *[F.sum(n).alias(n) for n in ("events", *count_names())]
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Visitors and products put in the cart, with no purchase at or after the latest time that was done."""
    latest = lambda action: F.max(F.when(F.col("action") == action, F.col("timestamp")))
    pairs = events.where(F.col("visitor").isNotNull() & F.col("product").isNotNull()).groupBy("visitor", "product")
    times = pairs.agg(latest(ADD_TO_CART).alias("last_cart"), latest(PURCHASE).alias("last_purchase"))
    open_ = F.col("last_purchase").isNull() | (F.col("last_purchase") < F.col("last_cart"))
    return times.where(F.col("last_cart").isNotNull() & open_).select("visitor", "product", "last_cart")


def referrer_credit(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Visits and their purchases per referrer that started the visit.

    That is the referrer of the visit's earliest event; of several at the same
    time, the smallest that is not null.
    """
    entry = F.min(F.struct("timestamp", F.col("referrer").isNull().alias("unknown"), "referrer")).alias("entry")
    bought = F.count_if(F.col("action") == PURCHASE).alias("bought")
    visits = _visit_slots(events, pause_ms, entry, bought).groupBy("visitor", "session_start").agg(
        F.min("entry").alias("entry"), F.sum("bought").alias("bought")
    )
    return visits.groupBy(F.col("entry.referrer").alias("referrer")).agg(
        F.count("*").alias("visits"),
        F.count_if(F.col("bought") > 0).alias("buying_visits"),
        F.sum("bought").alias("purchases"),
        (F.count_if(F.col("bought") > 0) / F.count("*")).alias("purchase_rate"),
    )


def page_transitions(events: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """How often visitors moved from one page to another within a visit.

    A null ``from_page`` is the entry to the site, a null ``to_page`` the exit.
    Pages seen at the same time follow each other in alphabetical order, and
    events without a page are passed over.

    Moves inside a time slot are found slot by slot, and only the first and
    last page of each slot are put in order along the visit, so no task sorts
    all events of a busy visitor.
    """
    seen = events.select("visitor", "timestamp", "page").distinct()
    place = F.when(F.col("page").isNotNull(), F.struct("timestamp", "page"))
    in_slot = Window.partitionBy("visitor", "slot", "early").orderBy("timestamp", "page")
    paged = seen.where(F.col("visitor").isNotNull() & F.col("page").isNotNull()).select("*", *_slot(pause_ms))
    inside = paged.select(F.lag("page").over(in_slot).alias("from_page"), F.col("page").alias("to_page")).where("from_page <> to_page")

    slots = _visit_slots(seen, pause_ms, F.min(place).alias("head"), F.max(place).alias("tail")).where(F.col("head").isNotNull())
    by_time = Window.partitionBy("visitor", "session_start").orderBy("first")
    ends = slots.select(
        F.lag("tail.page").over(by_time).alias("before"), F.col("head.page").alias("head"),
        F.col("tail.page").alias("tail"), F.lead("first").over(by_time).isNull().alias("leaves"),
    )
    arrivals = ends.select(F.col("before").alias("from_page"), F.col("head").alias("to_page")).where("from_page IS DISTINCT FROM to_page")
    exits = ends.where("leaves").select(F.col("tail").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    return inside.union(arrivals).union(exits).groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))


def retention_by_week(events: DataFrame) -> DataFrame:
    """Of the visitors first seen in each week, how many had an event in each later week."""
    weeks = events.where(F.col("visitor").isNotNull()).select("visitor", utc_week(F.col("timestamp")).alias("week")).distinct()
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitor")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count("*").alias("active_visitors"))  # a row per pair of weeks
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_visitors"))).over(Window.partitionBy("cohort_week"))
    # As decimals, for the distance of two 64-bit times may need 65 bits.
    later = (F.col("week").cast("decimal(20,0)") - F.col("cohort_week").cast("decimal(20,0)")) / (7 * DAY_MS)
    return active.select(
        "cohort_week", later.cast("bigint").alias("weeks_later"), size.alias("cohort_size"),
        "active_visitors", (F.col("active_visitors") / size).alias("retention"),
    )

"""Synthetic and resampled click events.

Randomness is a seeded hash of (seed, purpose, row number): each draw is
``pmod(xxhash64(seed, purpose, seq), n)``.  The same seed gives the same
rows however the work is partitioned, and every row is drawn
independently, so generation is embarrassingly parallel.

The generator's clock is a running sum of random gaps.  It is computed in
blocks: each block of ``block_rows`` rows sums its gaps, the small table
of block sums is prefix-summed, and each row adds its block's base to its
running sum inside the block (a window partitioned by block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktally.operators.numbering import dense_index
from clicktally.schema import ACTIONS, EVENT_FIELDS


def draw(seed: int, purpose: str, n: Column | int, seq: str = "seq") -> Column:
    """Uniform integer in 0..n-1 for each row, fixed by seed, purpose and row number."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), F.col(seq)), n_col.cast("bigint"))


def running_clock(
    spark: SparkSession,
    records: int,
    start_ms: int,
    time_multiplier: int,
    max_gap: int,
    seed: int,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """(seq, timestamp) for seq 0..records-1 on a non-decreasing clock.

    ``timestamp`` is ``start_ms`` at seq 0; each next row adds
    ``time_multiplier`` times a gap drawn from 0..max_gap-1.
    """
    ids = spark.range(records).withColumnRenamed("id", "seq")
    gaps = ids.withColumn("_gap", F.when(F.col("seq") == 0, F.lit(0)).otherwise(draw(seed, "gap", max_gap)))
    gaps = gaps.withColumn("_block", F.floor(F.col("seq") / F.lit(block_rows)).cast("bigint"))
    block_sums = gaps.groupBy("_block").agg(F.sum("_gap").alias("_block_sum"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = block_sums.select("_block", F.coalesce(F.sum("_block_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    clock = gaps.withColumn("_run", F.sum("_gap").over(within)).join(bases, "_block")
    timestamp = F.lit(start_ms) + F.lit(time_multiplier) * (F.col("_base") + F.col("_run"))
    return clock.select("seq", timestamp.cast("bigint").alias("timestamp"))


def synthesize_activity(
    products: DataFrame,
    referrers: DataFrame,
    records: int = 200,
    visitors: int = 1_000_000,
    pages: int = 15,
    time_multiplier: int = 480,
    max_gap: int = 200,
    start_ms: int = 0,
    seed: int = 42,
) -> DataFrame:
    """Click events drawn uniformly from indexed catalogs, on a rising clock.

    ``products`` is (idx, product, properties) and ``referrers`` is
    (idx, referrer), both indexed 0..N-1 (see ``sources.catalogs``).  Every
    catalog row, action, visitor and page is equally likely.
    """
    spark = products.sparkSession
    n_products = products.count()
    n_referrers = referrers.count()
    rows = running_clock(spark, records, start_ms, time_multiplier, max_gap, seed)
    rows = rows.select(
        "seq",
        "timestamp",
        draw(seed, "product", n_products).alias("_product_idx"),
        draw(seed, "referrer", n_referrers).alias("_referrer_idx"),
        F.element_at(F.array(*[F.lit(a) for a in ACTIONS]), (draw(seed, "action", len(ACTIONS)) + 1).cast("int")).alias(
            "action"
        ),
        F.concat(F.lit("Visitor-"), draw(seed, "visitor", visitors).cast("string")).alias("visitor"),
        F.concat(F.lit("Page-"), draw(seed, "page", pages).cast("string")).alias("page"),
    )
    rows = rows.join(products.withColumnRenamed("idx", "_product_idx"), "_product_idx")
    rows = rows.join(referrers.withColumnRenamed("idx", "_referrer_idx"), "_referrer_idx")
    return rows.select(
        "seq",
        "timestamp",
        "referrer",
        "action",
        F.lit(" ").alias("previewspage"),
        "visitor",
        "page",
        "product",
        "properties",
    )


def index_population(events: DataFrame) -> DataFrame:
    """Events numbered 0..N-1 in the order of all their fields (equal rows adjacent).

    The numbering depends only on the rows, not on how they are partitioned,
    because interchangeable rows are identical.
    """
    return dense_index(events.select(*EVENT_FIELDS), order_by=list(EVENT_FIELDS), name="_row")


def resample(events: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """``n`` independent uniform draws (with replacement) from ``events``.

    Each output row ``seq`` picks population row ``hash(seed, seq) mod N``
    and is joined to it by that index.  The draws are uniform, so no index
    is hot.
    """
    spark = events.sparkSession
    population = index_population(events)
    size = population.count()
    n = size if n is None else n
    if size == 0:
        schema = "seq bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.select(*EVENT_FIELDS).schema)
        return spark.createDataFrame([], schema)
    draws = spark.range(n).withColumnRenamed("id", "seq").withColumn("_row", draw(seed, "row", size))
    return draws.join(population, "_row").select("seq", *EVENT_FIELDS)


def restamp(events: DataFrame, clock_ms: Column | int | None = None) -> DataFrame:
    """Events with their time replaced by the send time (default: now, in epoch ms)."""
    if clock_ms is None:
        clock_ms = F.unix_millis(F.current_timestamp())
    elif not isinstance(clock_ms, Column):
        clock_ms = F.lit(clock_ms)
    return events.withColumn("timestamp", clock_ms.cast("bigint"))


def resample_stream(events: DataFrame, rows_per_second: int = 1, seed: int = 42) -> DataFrame:
    """Endless stream of uniform draws from ``events``, ``rows_per_second`` rows a second.

    Uses the ``rate`` source: its ``value`` is the draw number, and each
    draw joins the indexed population (a static table) by its hashed index.
    Each row's time is the rate source's timestamp in epoch ms, which is
    when the draw is emitted.  Without events, the stream has no rows.
    """
    spark = events.sparkSession
    population = index_population(events)
    size = max(1, population.count())
    rate = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", str(rows_per_second))
        .load()
        .select(F.col("value").alias("seq"), F.unix_millis(F.col("timestamp")).alias("_sent"))
    )
    draws = rate.withColumn("_row", draw(seed, "row", size))
    joined = draws.join(population, "_row")
    return joined.select("seq", F.col("_sent").alias("timestamp"), *EVENT_FIELDS[1:])

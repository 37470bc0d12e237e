"""Stream jobs that keep a small result up to date: a caller's SQL, a preview, trending products.

Each handles a micro-batch that is delivered twice like one delivered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from clicktally.functions.counting import floored
from clicktally.operators import messages
from clicktally.operators.counts import preview
from clicktally.schema import COUNTS_SCHEMA, EVENT_FIELDS, PAGE_VIEW
from clicktally.sources.tables import read_or_empty
from clicktally.workspace import discard, working_dir

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
HOUR_MS = 3_600_000
PREVIEWS_SCHEMA = StructType([*COUNTS_SCHEMA.fields, StructField("batch_id", LongType())])
TRENDING_SCHEMA = "product string, pageviewcount long, rank int, hour long"


def _start(stream: DataFrame, write, checkpoint: str, trigger: dict | None, mode: str = "update") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_sql_job(topic: DataFrame, statement: str, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Runs ``statement`` once per micro-batch of ``topic`` and collects its rows under ``sink_path``.

    The view ``activity`` holds the events of the micro-batch's good payloads.
    The statement runs in the session of the micro-batch, so it also sees the
    tables and functions that were there when the job started.  Rows are
    stored by micro-batch: one that is delivered again replaces its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("activity")
        batch.sparkSession.sql(statement).write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return _start(messages.good_events(topic).select(*EVENT_FIELDS), write, checkpoint, trigger, mode="append")


def start_preview_job(
    topic: DataFrame, preview_path: str, checkpoint: str, n: int = 100, show: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """After every micro-batch, stores (and prints, with ``show``) the first ``n`` running totals by product.

    Products are never removed, so a product among the first ``n`` was there
    before or is in the micro-batch: the previous preview and the changed
    totals are enough to make the next one.  :func:`read_preview` reads it.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = preview(batch.select(*COUNTS_SCHEMA.fieldNames()), n).withColumn("changed", F.lit(1))
        before = read_preview(spark, preview_path, before=batch_id).withColumn("changed", F.lit(0))
        newest = F.max_by(F.struct(*COUNTS_SCHEMA.fieldNames()), "changed").alias("row")
        rows = preview(before.unionByName(changed).groupBy("product").agg(newest).select("row.*"), n)
        path = f"{preview_path}/batch_id={batch_id}"
        rows.coalesce(1).write.mode("overwrite").parquet(path)
        if show:
            spark.read.parquet(path).show(n, truncate=False)
        made.append(path)
        while len(made) > 2:  # the last one before this is needed if this micro-batch comes again
            discard(spark, made.pop(0))

    return _start(messages.first_seen_totals(messages.good_events(topic)), write, checkpoint, trigger)


def read_preview(spark: SparkSession, preview_path: str, before: int | None = None) -> DataFrame:
    """The latest preview, or the latest of those made before micro-batch ``before``."""
    stored = read_or_empty(spark, preview_path, PREVIEWS_SCHEMA)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    latest = stored.agg(F.max("batch_id")).first()[0]
    return stored.where(F.col("batch_id") == (-1 if latest is None else latest)).select(*COUNTS_SCHEMA.fieldNames())


def _best(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` products of each hour with the most page views, ranked."""
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("pageviewcount"), "product"))
    return counts.select("product", "pageviewcount", rank.alias("rank"), "hour").where(F.col("rank") <= k)


def start_trending_job(topic: DataFrame, table_path: str, checkpoint: str, k: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the ``k`` products with the most page views of each hour of event time, late events included.

    The state holds every count, the table only the best of each hour.  Counts
    never fall, so a product among the best of an hour was there before or is
    in the micro-batch; only the hours of the micro-batch are rewritten.
    Messages without a time belong to no hour.  :func:`read_trending` reads the table.
    """
    viewed = (F.col("action") == PAGE_VIEW) & F.col("product").isNotNull() & (F.col("timestamp") != 0)
    views = messages.good_events(topic).where(viewed).groupBy(floored(F.col("timestamp"), HOUR_MS).alias("hour"), "product")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with working_dir(spark, "trending") as work:
            _best(batch, k).write.parquet(f"{work}/changed")
            changed = spark.read.schema(TRENDING_SCHEMA).parquet(f"{work}/changed")
            before = read_or_empty(spark, table_path, TRENDING_SCHEMA).join(changed.select("hour").distinct(), "hour", "left_semi")
            counts = before.unionByName(changed).groupBy("hour", "product").agg(F.max("pageviewcount").alias("pageviewcount"))
            _best(counts, k).write.parquet(f"{work}/hours")
            hours = spark.read.schema(TRENDING_SCHEMA).parquet(f"{work}/hours").write.mode("overwrite")
            hours.option("partitionOverwriteMode", "dynamic").partitionBy("hour").parquet(table_path)

    return _start(views.agg(F.count("*").alias("pageviewcount")), write, checkpoint, trigger)


def read_trending(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, TRENDING_SCHEMA).select("hour", "rank", "product", "pageviewcount")

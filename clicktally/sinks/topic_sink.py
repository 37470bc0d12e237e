"""Publishing messages to a topic.

A topic here is either a live Kafka topic (Spark's ``kafka`` sink, which
assigns offsets itself; needs the spark-sql-kafka package) or a Parquet
message folder with the columns a topic source delivers.  For the folder,
offsets are assigned like a broker would: consecutive per partition, in a
given order, using the parallel dense numbering (no single-task window).
A failed write fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.operators.numbering import dense_index
from clicktally.schema import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def with_positions(
    rows: DataFrame,
    topic: str,
    partition: Column,
    order_by: list[str] | None = None,
    first_offset: int = 0,
) -> DataFrame:
    """Adds ``topic``, ``partition`` and consecutive per-partition ``offset``.

    ``order_by`` orders messages within a partition; without it they keep
    their current order, which needs no sort.
    """
    placed = rows.withColumn("partition", partition.cast("int"))
    numbered = dense_index(
        placed,
        order_by=order_by or [],
        group_by=["partition"],
        name="offset",
        start=first_offset,
        global_order=bool(order_by),
    )
    return numbered.withColumn("topic", F.lit(topic))


def as_messages(rows: DataFrame, append_time: Column | None = None) -> DataFrame:
    """Rows with topic/partition/offset/key/value as full message rows."""
    when = append_time if append_time is not None else F.current_timestamp()
    return rows.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        when.alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_folder(messages: DataFrame, path: str) -> None:
    """Appends messages to a Parquet topic folder."""
    messages.select(*MESSAGE_COLUMNS).write.mode("append").parquet(path)


def write_kafka(rows: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Sends rows (``key``, ``value``, optional ``partition``) to a Kafka topic."""
    cols = [c for c in ("key", "value", "partition") if c in rows.columns]
    (
        rows.select(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

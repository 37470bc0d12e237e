"""Topic messages as a batch table or a stream.

Messages carry the columns a topic source delivers (``topic``,
``partition``, ``offset``, ``key``, ``value``, ``timestamp``,
``timestampType``).  Three sources give them:

* a Parquet table of messages (batch, or a folder of files as a stream);
* a live Kafka topic through Spark's ``kafka`` source (needs the
  spark-sql-kafka package on the cluster; not exercised by the tests);
* an explicit set of (topic, partition, start offset) assignments applied
  to either, reading each listed partition from its offset inclusive.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.schema import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """All messages of a Parquet message table."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def stream_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of the Parquet files arriving under ``path``, as a stream.

    Each micro-batch takes new files; ``max_files_per_trigger`` bounds how
    many.  The source records the files it has read in the query's
    checkpoint, so a restart continues where the last committed batch ended.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    assignments: dict[tuple[str, int], int] | None = None,
    topics: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A live topic through Spark's Kafka source.

    ``assignments`` maps (topic, partition) to an inclusive start offset and
    is passed as the source's ``assign`` and ``startingOffsets`` options;
    otherwise ``topics`` is subscribed from the earliest offsets.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if assignments:
        by_topic: dict[str, list[int]] = {}
        starts: dict[str, dict[str, int]] = {}
        for (topic, partition), offset in assignments.items():
            by_topic.setdefault(topic, []).append(partition)
            starts.setdefault(topic, {})[str(partition)] = offset
        reader = reader.option("assign", json.dumps(by_topic)).option("startingOffsets", json.dumps(starts))
    else:
        reader = reader.option("subscribe", topics or "").option("startingOffsets", "earliest")
    if max_offsets_per_trigger is not None:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.option("failOnDataLoss", "true").load().select(*MESSAGE_COLUMNS)


def from_start_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages of the listed (topic, partition) pairs at or after their start offset.

    ``start_offsets`` has one row per partition to read (repeated rows are
    copies and collapse).  The join is an equi-join on (topic, partition);
    Spark broadcasts the offsets when its size estimate is under the
    broadcast threshold and shuffles otherwise, so no size is assumed here.
    """
    starts = start_offsets.select(
        "topic", "partition", F.col("offset").alias("_start_offset")
    ).dropDuplicates(["topic", "partition"])
    return (
        messages.join(starts, ["topic", "partition"], "inner")
        .filter(F.col("offset") >= F.col("_start_offset"))
        .select(*MESSAGE_COLUMNS)
    )


def start_copy(messages: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Copies a stream of messages to ``path``, those of a topic partition in ascending offset order.

    A partition's messages of one micro-batch lie in one file, so whoever reads
    a file from its start gets them in order; a later micro-batch has later
    ones.  A micro-batch that is delivered again replaces its own files.
    """
    place = ["topic", "partition"]

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = batch.repartition(*place).sortWithinPartitions(*place, "offset")
        ordered.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id:012d}")

    return messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()

"""Structured Streaming jobs: running totals from the topic, counts from log files.

The stream job reads messages, decodes them, and keeps per product the
all-time counts and the first-seen payload time in one built-in streaming
aggregation (state in the state store, checkpointed with the source
offsets).  In ``update`` mode each micro-batch emits the products it
changed, and ``foreachBatch`` upserts those totals into the serving table.
Totals, not increments, are written, so re-delivering a micro-batch after a
failure writes the same rows again and changes nothing.

In lenient mode the payloads are decoded once, by a landing query that
writes every message (flattened, with its reason) through the exactly-once
file sink; bad ones form the quarantine and good ones feed the totals
query.  In strict mode a bad payload instead fails its micro-batch before
anything is written, and the query stops with the error.

Set ``spark.sql.shuffle.partitions`` before the first run of a query: the
checkpoint fixes the number of state partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktally.functions import json_codec
from clicktally.functions.counting import action_counts
from clicktally.operators import messages as msg
from clicktally.schema import EVENT_FIELDS
from clicktally.sinks import serving_table
from clicktally.sources import click_log
from clicktally.sources.tables import read_or_empty
from clicktally.functions.checks import raise_when

DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The default state store holds every group of all versions it keeps on the heap and copies them for each
# micro-batch.  RocksDB holds them on disk, in bounded memory, and saves only what a micro-batch changed.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # Whole files, not lists of changes, so that a restart needn't repeat every change.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
LINES_PER_STATE_PARTITION = 500_000


@dataclass
class StreamRun:
    """Handles of the queries one job started.

    ``pending`` starts the totals query once the landing query has caught
    up; it is used with ``availableNow`` triggers, where the totals query
    must only start after everything available has landed.
    """

    totals: StreamingQuery | None
    quarantine: StreamingQuery | None = None
    pending: Callable[[], StreamingQuery] | None = None

    def wait(self) -> None:
        """Blocks until every query ends; when one fails, stops the others and raises its error."""
        if self.pending is not None:
            self.quarantine.awaitTermination()
            self.totals, self.pending = self.pending(), None
        running = [q for q in (self.quarantine, self.totals) if q is not None]
        try:
            while running:
                running = [q for q in running if not q.awaitTermination(1)]
        except StreamingQueryException:
            self.stop()
            raise

    def stop(self) -> None:
        for q in (self.totals, self.quarantine):
            if q is not None:
                q.stop()


def _counted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull() & F.col("event.product").isNotNull()).select(
        "partition", "offset", "append_time", *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]
    )


def running_totals(events: DataFrame) -> DataFrame:
    """Per product: first-seen payload time (arrival order) and all-time counts."""
    return msg.first_seen_totals(events)


def upsert_totals_writer(table_path: str):
    """foreachBatch function upserting a micro-batch of totals by product."""

    def write(batch: DataFrame, batch_id: int) -> None:
        serving_table.upsert(batch.sparkSession, table_path, batch, key=("product",))

    return write


POSITION = ["topic", "partition", "offset"]
LANDED_SCHEMA = (
    "topic string, partition int, offset bigint, append_time timestamp, value binary, reason string, "
    + ", ".join(f"{n} {'bigint' if n == 'timestamp' else 'string'}" for n in EVENT_FIELDS)
    + ", kind string"
)


def _landed_rows(decoded: DataFrame) -> DataFrame:
    """Decoded messages as flat rows: ``kind`` is 'good' for counted events, else 'bad'."""
    reason = F.coalesce(F.col("reason"), F.when(F.col("event.product").isNull(), F.lit(json_codec.NULL_PRODUCT)))
    return decoded.select(
        "topic",
        "partition",
        "offset",
        "append_time",
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reason"),
        *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS],
        F.when(reason.isNull(), F.lit("good")).otherwise(F.lit("bad")).alias("kind"),
    )


def _quarantined(spark: SparkSession, landing_path: str, replay_path: str | None) -> DataFrame:
    bad = spark.read.schema(LANDED_SCHEMA).parquet(landing_path).filter(F.col("kind") == "bad")
    if replay_path is None:
        return bad
    replayed = read_or_empty(spark, replay_path, LANDED_SCHEMA).select(*POSITION)
    return bad.join(replayed, POSITION, "left_anti")


def read_quarantine(spark: SparkSession, landing_path: str, replay_path: str | None = None) -> DataFrame:
    """Quarantined messages (position, value, reason) of a job's landing folder, without those replayed since."""
    return _quarantined(spark, landing_path, replay_path).select(*POSITION, "value", "reason")


def replay_quarantine(spark: SparkSession, landing_path: str, replay_path: str) -> None:
    """Judges the quarantined messages again, this time passing over unknown keys.

    Messages that are good now are written to ``replay_path``.  By that one
    write they leave the quarantine and reach the job that reads this folder
    (see :func:`start_totals_job`), which counts them at their own place in
    arrival order.  Another replay finds them gone and changes nothing.
    """
    bad = _quarantined(spark, landing_path, replay_path).select(*POSITION, "append_time", "value")
    good = _landed_rows(json_codec.decode(bad, ignore_unknown=True)).filter(F.col("kind") == "good")
    good.write.mode("append").parquet(replay_path)


def start_totals_job(
    messages: DataFrame,
    table_path: str,
    checkpoint: str,
    landing_path: str | None = None,
    strict: bool = False,
    trigger: dict | None = None,
    replay_path: str | None = None,
) -> StreamRun:
    """Starts the running-totals job over a stream of messages.

    ``table_path`` must hold a serving table (``serving_table.create``).

    Lenient mode (``landing_path`` given): a landing query decodes each
    payload once and writes every message, flattened, to ``landing_path``
    with the exactly-once file sink, partitioned by ``kind``: 'bad' rows (bad payloads and null-product events, with their
    reason) are the quarantine, 'good' rows feed a second query that keeps
    the running totals.  The totals query reads the landing folder through
    the file sink's commit log, so it never sees a partial batch.

    With ``replay_path``, the totals also count what :func:`replay_quarantine`
    writes there.  Give it from the first run of a checkpoint on, which fixes
    the folders that its query reads.

    Strict mode: a bad payload or a null product fails its micro-batch
    before anything is written, and the query stops with the error.
    """
    trigger = trigger or DEFAULT_TRIGGER
    decoded = msg.decoded(messages)
    if strict or landing_path is None:
        if strict:
            problem = F.coalesce(
                F.col("reason"), F.when(F.col("event.product").isNull(), F.lit(json_codec.NULL_PRODUCT))
            )
            message = F.concat(
                F.lit("bad message at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                problem,
            )
            decoded = decoded.filter(raise_when(problem.isNotNull(), message))
        return StreamRun(_start_totals(running_totals(_counted(decoded)), table_path, checkpoint, trigger))
    spark = messages.sparkSession
    landing_query = (
        _landed_rows(decoded)
        .writeStream.format("parquet")
        .partitionBy("kind")
        .option("checkpointLocation", f"{checkpoint}/landing")
        .trigger(**trigger)
        .start(landing_path)
    )

    def start_totals() -> StreamingQuery:
        landed = spark.readStream.schema(LANDED_SCHEMA).parquet(landing_path).filter(F.col("kind") == "good")
        if replay_path is not None:
            spark.createDataFrame([], LANDED_SCHEMA).write.mode("ignore").parquet(replay_path)  # a stream needs a folder
            landed = landed.unionByName(spark.readStream.schema(LANDED_SCHEMA).parquet(replay_path))
        events = landed.select("partition", "offset", "append_time", *EVENT_FIELDS)
        return _start_totals(running_totals(events), table_path, checkpoint, trigger)

    if trigger.get("availableNow") or trigger.get("once"):
        return StreamRun(None, landing_query, pending=start_totals)
    return StreamRun(start_totals(), landing_query)


def _start_totals(totals: DataFrame, table_path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(upsert_totals_writer(table_path))
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(**trigger)
        .start()
    )


def microbatch_counts(events: DataFrame, sink_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch action counts per (product, millisecond), no memory across batches.

    Each micro-batch's counts are appended to ``sink_path`` with its
    ``batch_id``; a re-run batch overwrites its own batch folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("product", "timestamp").agg(*action_counts())
        counts.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def stream_log_files(spark, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of log files arriving under ``landing``, with each line's file name.

    A file written as ``source_file=<name>/part-*`` (Spark's partitioned
    layout) is named ``<name>``; any other file by its own name.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = F.col("_metadata.file_path")
    from_dir = F.regexp_extract(path, r"source_file=([^/]*)/[^/]*$", 1)
    name = click_log.file_name(F.when(from_dir != "", from_dir).otherwise(path))
    return reader.text(landing).select(F.col("value").alias("line"), name.alias("source_file"))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the queries started meanwhile, which keep them; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_log_counts_job(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    quarantine_path: str,
    trigger: dict | None = None,
    expected_lines: int | None = None,
) -> StreamRun:
    """Counts arriving log lines per (product, millisecond) across all files read.

    State keeps each group's totals; after every micro-batch the groups it
    touched are upserted into the batch serving table with their totals so
    far.  Bad lines go to the quarantine; null-product groups are written
    there too (as rows with reason ``null_product``) instead of the table.

    There are nearly as many groups as lines, so the state is kept on disk.
    ``expected_lines``, about how many lines the log will hold, sets the
    number of state partitions at the first run of a checkpoint; without it
    the session's ``spark.sql.shuffle.partitions`` does.
    """
    trigger = trigger or DEFAULT_TRIGGER
    parsed = click_log.with_parse(lines)
    # A good line's reason is null, which no comparison lets through.
    bad = parsed.filter(F.col("p.reason") != "empty").select(
        "line", "source_file", F.col("p.reason").alias("reason"), F.col("p.n_fields").alias("n_fields")
    )
    bad_query = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/bad_lines")
        .trigger(**trigger)
        .start(f"{quarantine_path}/lines")
    )
    good = parsed.filter(F.col("p.reason").isNull()).select(
        F.col("p.ts").alias("timestamp"), F.col("p.fields.action").alias("action"), F.col("p.fields.product").alias("product")
    )
    counts = good.groupBy("product", "timestamp").agg(*action_counts())

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = f"{quarantine_path}/_batches/{batch_id}"
        batch.write.mode("overwrite").parquet(staged)
        rows = spark.read.parquet(staged)
        rows.filter(F.col("product").isNull()).withColumn("reason", F.lit("null_product")).write.mode(
            "overwrite"
        ).parquet(f"{quarantine_path}/null_product/batch={batch_id}")
        serving_table.upsert(spark, table_path, rows.filter(F.col("product").isNotNull()), staged=True)

    spark = lines.sparkSession
    settings = dict(STATE_ON_DISK)
    if expected_lines is not None:
        partitions = max(spark.sparkContext.defaultParallelism, -(-expected_lines // LINES_PER_STATE_PARTITION))
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    with _settings(spark, settings):
        totals_query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/totals")
            .trigger(**trigger)
            .start()
        )
    return StreamRun(totals_query, bad_query)

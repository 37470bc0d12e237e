"""Batch jobs: count the click log into the serving table, land event tables,
write and generate logs, publish to topics.

Each job parses its input once and materialises the parse to a staging
folder under the session's checkpoint folder when several outputs read it
(quarantine, counts, per-file runs), so no input is parsed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions import csv_line, json_codec
from clicktally.functions.counting import action_counts, utc_day
from clicktally.operators import counts, generate, messages
from clicktally.schema import EVENT_FIELDS, TEXT_FIELDS
from clicktally.sinks import external_store, serving_table, topic_sink
from clicktally.sources import click_log
from clicktally.sources.tables import read_or_empty
from clicktally.workspace import working_dir


def batch_job_strict(spark: SparkSession, log: DataFrame, table_path: str) -> None:
    """Counts a log that must be entirely good and upserts the counts.

    Any bad non-empty line, or a null product, fails the job before the
    serving table is touched: the upsert first stages the whole batch, and
    staging evaluates the validation of every line.
    """
    rows = counts.activity_by_product(click_log.strict_events(log))
    serving_table.upsert(spark, table_path, rows)


def _stage_parse(spark: SparkSession, log: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    parsed = click_log.with_parse(log).select(
        # The raw line is kept only where the quarantine needs it.
        F.when(F.col("p.reason").isNotNull(), F.col("line")).alias("line"),
        "source_file",
        F.col("p.reason").alias("reason"),
        F.col("p.n_fields").alias("n_fields"),
        F.col("p.ts").alias("timestamp"),
        *[F.col(f"p.fields.{n}").alias(n) for n in TEXT_FIELDS],
    )
    writer = parsed.write.partitionBy(partition_by) if partition_by else parsed.write
    writer.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)  # else file names that look like numbers or dates become such


def _good(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reason").isNull()).select("source_file", *EVENT_FIELDS)


def _bad(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("reason").isNotNull() & (F.col("reason") != "empty")).select(
        "line", "source_file", "reason", "n_fields"
    )


def _write_by_file(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Writes rows partitioned by log file, in place of all that the same files had there.

    Each file also gets one row with nothing but its name, so that it
    replaces its old rows even where it has no new ones.
    """
    (
        rows.unionByName(files, allowMissingColumns=True)
        .hint("rebalance", "source_file")
        .sortWithinPartitions("source_file", rows.columns[0])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(path)
    )


def _quarantine(staged: DataFrame, path: str) -> None:
    """Bad lines, and counts of events without a product, by log file."""
    files = staged.select("source_file").distinct()
    _write_by_file(_bad(staged), files, f"{path}/lines")
    unnamed = _good(staged).filter(F.col("product").isNull()).groupBy("source_file", "product", "timestamp")
    _write_by_file(unnamed.agg(*action_counts()), files, f"{path}/null_product")


def _count_and_quarantine(spark: SparkSession, log: DataFrame, quarantine_path: str, write: Callable[[DataFrame], None]) -> None:
    """Quarantines what cannot be keyed, and writes the counts of the rest."""
    with working_dir(spark, "batch-parse") as work:
        staged = _stage_parse(spark, log, f"{work}/parsed")
        _quarantine(staged, quarantine_path)
        write(counts.activity_by_product(_good(staged).filter(F.col("product").isNotNull())))


def batch_job_with_quarantine(
    spark: SparkSession, log: DataFrame, table_path: str, quarantine_path: str
) -> None:
    """Counts the good lines, quarantines the rest, upserts the counts.

    Bad lines go to ``quarantine_path/lines`` with file and reason; count
    groups with a null product (which cannot be keyed) to
    ``quarantine_path/null_product``.  Re-running on the same input leaves
    the table and the quarantine unchanged.
    """
    _count_and_quarantine(spark, log, quarantine_path, lambda rows: serving_table.upsert(spark, table_path, rows))


def batch_job_to_store(spark: SparkSession, log: DataFrame, store: external_store.Store, quarantine_path: str) -> None:
    """The quarantining batch job with its table in a store that the caller names by format and options."""
    _count_and_quarantine(spark, log, quarantine_path, lambda rows: external_store.upsert(spark, store, rows))


def daily_batch_upsert_runs(
    spark: SparkSession, log: DataFrame, table_path: str, quarantine_path: str
) -> list[str]:
    """Runs the quarantining job once per log file, in file-name order.

    The log is parsed once and staged partitioned by file, so each run
    reads only its file.  Bad lines and null-product count groups of every
    file are quarantined in one pass, keeping their file name.  Returns the
    file names in the order they were applied.
    """
    with working_dir(spark, "daily-parse") as work:
        staged = _stage_parse(spark, log, f"{work}/parsed", partition_by="source_file")
        _quarantine(staged, quarantine_path)
        # One name per log file: bounded by the number of files, not by their size.
        files = sorted(r["source_file"] for r in staged.select("source_file").distinct().collect())
        for name in files:
            one = _good(staged.filter(F.col("source_file") == F.lit(name)))
            rows = counts.activity_by_product(one.filter(F.col("product").isNotNull()))
            serving_table.upsert(spark, table_path, rows)
    return files


LOG_EVENT_TABLE = ", ".join(f"{c} {'bigint' if c == 'timestamp' else 'string'}" for c in EVENT_FIELDS) + ", event_day bigint, source_file string"


def log_to_event_table(spark: SparkSession, log: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Lands good lines as typed events partitioned by UTC day and log file.

    Loading a file again replaces all its rows, also those on days that it no
    longer has, and its bad lines.
    """
    with working_dir(spark, "landing-parse") as work:
        staged = _stage_parse(spark, log, f"{work}/parsed")
        files = staged.select("source_file").distinct()
        events = _good(staged).select(*EVENT_FIELDS, utc_day(F.col("timestamp")).alias("event_day"), "source_file")
        # A row with nothing but day and file stands for each partition that these files had before.
        stored = read_or_empty(spark, table_path, LOG_EVENT_TABLE).select("event_day", "source_file")
        stored.join(files, "source_file", "left_semi").distinct().write.parquet(f"{work}/days")
        days = spark.read.schema("event_day bigint, source_file string").parquet(f"{work}/days")
        rows = events.unionByName(days, allowMissingColumns=True).hint("rebalance", "event_day", "source_file")
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("event_day", "source_file").parquet(table_path)
        _write_by_file(_bad(staged), files, f"{quarantine_path}/lines")


def read_log_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = read_or_empty(spark, table_path, LOG_EVENT_TABLE).where("timestamp is not null")
    return rows.select("source_file", "event_day", *EVENT_FIELDS)


def topic_to_event_table(
    spark: SparkSession,
    topic: DataFrame,
    table_path: str,
    quarantine_path: str,
    load_id: str | None = None,
) -> None:
    """Lands good payloads as typed events partitioned by UTC day.

    Only messages whose position is not stored yet are appended, so a rerun
    or an overlapping load never stores a message twice, drops one or
    rewrites stored rows.
    Bad payloads are written to the quarantine under ``load=<load_id>``,
    replacing an earlier attempt of the same load.
    """
    with working_dir(spark, "topic-decode") as work:
        without_good_values(messages.decoded(topic)).write.parquet(f"{work}/decoded")
        decoded = spark.read.parquet(f"{work}/decoded")
        load_id = load_id or work.rsplit("-", 1)[-1]
        messages.quarantine_rows(decoded).filter(F.col("reason") != json_codec.NULL_PRODUCT).write.mode(
            "overwrite"
        ).parquet(f"{quarantine_path}/load={load_id}")
        good = decoded.filter(F.col("reason").isNull()).select(
            "topic", "partition", "offset", "append_time", *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]
        )
        position = ["topic", "partition", "offset"]
        rows = messages.event_table(good).dropDuplicates(position)
        # Only the batch's own days can hold its messages.
        stored = serving_table.only_partitions_of(read_or_empty(spark, table_path, rows.schema), rows, ["event_day"], f"{work}/days")
        rows = rows.join(stored.select(position), position, "left_anti")
        rows.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(table_path)


def rebuild_stream_table(spark: SparkSession, topic: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Replaces the whole stream serving table by totals counted anew over ``topic``.

    For recovery after a lost checkpoint: rows that an earlier run left under
    another first-seen time go, too.  The quarantine is replaced as well.
    """
    with working_dir(spark, "rebuild") as work:
        without_good_values(messages.decoded(topic)).write.parquet(f"{work}/decoded")
        decoded = spark.read.parquet(f"{work}/decoded")
        messages.quarantine_rows(decoded).write.mode("overwrite").parquet(quarantine_path)
        counted = decoded.filter(F.col("reason").isNull() & F.col("event.product").isNotNull()).select(
            "partition", "offset", "append_time", *[F.col(f"event.{n}").alias(n) for n in EVENT_FIELDS]
        )
        messages.first_seen_totals(counted).write.parquet(f"{work}/totals")
        serving_table.create(spark, table_path, spark.read.parquet(f"{work}/totals"), key=("product",))


def start_topic_landing_job(messages_stream: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None):
    """Lands a message stream into the day-partitioned event table.

    Each micro-batch is loaded with :func:`topic_to_event_table` under its
    batch id.  A micro-batch replayed after a failure merges into the same
    days and replaces its own quarantine folder, so restarts never store a
    message twice.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        topic_to_event_table(batch.sparkSession, batch, table_path, quarantine_path, load_id=str(batch_id))

    return (
        messages_stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


def read_topic_event_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(
        "topic", "partition", "offset", "append_time", "event_day", *EVENT_FIELDS
    )


def without_good_values(decoded: DataFrame) -> DataFrame:
    """Decoded messages with the raw payload kept only for rows the quarantine needs."""
    needed = F.col("reason").isNotNull() | F.col("event.product").isNull()
    return decoded.withColumn("value", F.when(needed, F.col("value")))


def write_log(events: DataFrame, path: str, skip_if_exists: bool = False) -> None:
    """Writes events as a headerless UTF-8 CSV log, replacing an existing one.

    Fields holding a comma, quote or line break are quoted (RFC 4180); a
    null is an empty unquoted field.  With ``skip_if_exists`` an existing
    log is left as it is.
    """
    lines = events.select(csv_line.format_line(*[F.col(n) for n in EVENT_FIELDS]).alias("value"))
    lines.write.mode("ignore" if skip_if_exists else "overwrite").option("lineSep", "\n").text(path)


def generate_log(
    spark: SparkSession,
    products: DataFrame,
    referrers: DataFrame,
    path: str,
    skip_if_exists: bool = False,
    **params,
) -> None:
    """Synthesises click events from indexed catalogs and writes them as a log."""
    events = generate.synthesize_activity(products, referrers, **params)
    write_log(events, path, skip_if_exists=skip_if_exists)


def publish_events(
    spark: SparkSession, events: DataFrame, topic: str, path: str, n_partitions: int = 1
) -> None:
    """Publishes events as JSON messages with null keys to a topic folder."""
    rows = events.select(F.lit(None).cast("binary").alias("key"), json_codec.encode().alias("value"))
    partition = F.pmod(F.xxhash64(F.col("value")), F.lit(n_partitions))
    placed = topic_sink.with_positions(rows, topic, partition)
    topic_sink.write_folder(topic_sink.as_messages(placed), path)


def replay_log_to_topic(
    spark: SparkSession,
    events: DataFrame,
    path: str,
    topic: str = "activity-replay",
    start_ms: int = 0,
    interval_ms: int = 1000,
    seed: int = 42,
    n: int | None = None,
    n_partitions: int = 1,
) -> None:
    """Resamples events, stamps draw ``seq`` with ``start_ms + interval_ms * seq``,
    and publishes them as JSON with null keys.

    Draw ``seq`` goes to partition ``seq mod n_partitions`` at offset
    ``seq div n_partitions``, so offsets are consecutive and rise with
    send time in every partition.
    """
    drawn = generate.resample(events, n=n, seed=seed)
    sent = drawn.withColumn("timestamp", (F.lit(start_ms) + F.lit(interval_ms) * F.col("seq")).cast("bigint"))
    rows = sent.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.col("seq"), F.lit(n_partitions)).cast("int").alias("partition"),
        F.floor(F.col("seq") / F.lit(n_partitions)).cast("bigint").alias("offset"),
        F.lit(None).cast("binary").alias("key"),
        json_codec.encode().alias("value"),
        F.timestamp_millis(F.col("timestamp")).alias("_append"),
    )
    topic_sink.write_folder(topic_sink.as_messages(rows, F.col("_append")), path)


def routed_publish(spark: SparkSession, topic: DataFrame, path: str, name: str = "activity-routed", n_partitions: int = 50) -> None:
    """Republishes messages to an ``n_partitions`` topic, keyed ones to key mod n.

    Unkeyed messages are spread by a hash of their position.  Within each
    target partition, offsets follow the input's arrival order.
    """
    rows = topic.filter(F.col("value").isNotNull()).select(
        "key",
        "value",
        F.col("timestamp").alias("_t"),
        F.col("partition").alias("_p"),
        F.col("offset").alias("_o"),
    )
    target = F.coalesce(
        messages.key_partition(F.col("key"), n_partitions),
        F.pmod(F.xxhash64(F.col("_p"), F.col("_o")), F.lit(n_partitions)).cast("int"),
    )
    placed = topic_sink.with_positions(rows, name, target, order_by=["_t", "_p", "_o"])
    topic_sink.write_folder(topic_sink.as_messages(placed), path)

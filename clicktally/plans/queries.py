"""Every job and report as a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables (see
``clicktally.sources.tables``).  Each function reads the whole tables it
needs and returns a DataFrame.  Jobs that write (serving tables, event
tables, topics, stream state) work in fresh folders under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.  Stream
jobs run with an ``availableNow`` trigger, which processes everything
available and stops; in production they run on their 30-second trigger.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from clicktally.functions import json_codec
from clicktally.functions.counting import count_names
from clicktally.operators import counts, generate, messages, reports, visits
from clicktally.plans import batch_jobs
from clicktally.schema import COUNTS_SCHEMA, EVENT_FIELDS, MESSAGE_SCHEMA
from clicktally.sinks import external_store, serving_table
from clicktally.sources import click_log, tables, topic
from clicktally.streaming import jobs, live_tables
from clicktally.workspace import fresh_dir, shared_dir

log = logging.getLogger(__name__)

AVAILABLE_NOW = {"availableNow": True}

# Parameters of the generator and replayer as the project runs them.
GENERATOR_RECORDS = 300_000
GENERATOR_VISITORS = 1_000_000
GENERATOR_PAGES = 15
GENERATOR_TIME_MULTIPLIER = 480
GENERATOR_MAX_GAP = 200
GENERATOR_START_MS = 1_772_323_200_000
SEED = 42
REPLAY_START_MS = 1_772_323_200_000
RESTAMP_CLOCK_MS = 1_772_323_200_000
HISTORY_PRODUCT = "Kestrel Provisions"
LOOKUP_PRODUCTS = ["Kestrel Provisions", "Fen, Hollow & Co", "O'Leary's Larder", "Café Noé", "No Such Brand", "Kestrel Provisions"]
MERGE_CUTOFF_MS = 1_771_113_600_000  # 15 February 2026, 00:00 UTC
FORECAST_FROM_MS = 1_771_718_400_000  # 22 February 2026, 00:00 UTC


# ---------------------------------------------------------------- inputs


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.read_log_table(spark, tables.table_path(data_dir, tables.CLICK_LOG))


def _good(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.good_events(_log(spark, data_dir))


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.read_messages(spark, tables.table_path(data_dir, tables.TOPIC_MESSAGES))


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = tables.table_path(data_dir, tables.TOPIC_MESSAGES)
    # A glob matching exactly this table: the file source takes folders or globs.
    return topic.stream_messages(spark, f"{path[:-1]}[{path[-1]}]")


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, tables.SERVED_BATCH_COUNTS).select(*[f.name for f in COUNTS_SCHEMA.fields])


def _serving_copy(spark: SparkSession, data_dir: str, label: str) -> str:
    """A fresh serving table holding served_batch_counts, the table before a run."""
    path = fresh_dir(spark, label)
    serving_table.create(spark, path, _served(spark, data_dir))
    return path


def _empty_stream_table(spark: SparkSession, label: str) -> str:
    path = fresh_dir(spark, label)
    serving_table.create_empty(spark, path, key=("product",))
    return path


# ---------------------------------------------------------------- log readers


def csv_activity_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.scan_fields(_log(spark, data_dir))


def typed_activity_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.typed_projection(click_log.scan_fields(_log(spark, data_dir)))


def strict_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.strict_events(_log(spark, data_dir))


def drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _good(spark, data_dir)


def drop_malformed_rows_split_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.split_rule_events(_log(spark, data_dir))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_log.bad_lines(_log(spark, data_dir))


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.log_file_summary(click_log.with_parse(_log(spark, data_dir)))


# ---------------------------------------------------------------- counts


def activity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.activity_by_product(_good(spark, data_dir))


# The project's batch statement, run over the view ``activity``.
BATCH_STATEMENT = (
    "SELECT product, timestamp, "
    "SUM(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS addtocartcount, "
    "SUM(CASE WHEN action = 'page_view' THEN 1 ELSE 0 END) AS pageviewcount, "
    "SUM(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS purchasecount "
    "FROM activity GROUP BY product, timestamp"
)


def sql_over_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    _good(spark, data_dir).createOrReplaceTempView("activity")
    return spark.sql(BATCH_STATEMENT)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits: when they began and ended, and what was done in them."""
    return visits.sessions(_good(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors to remind of a product that they left in the cart."""
    return visits.abandoned_carts(_good(spark, data_dir))


def referrer_purchase_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which traffic sources bring buyers: visits and purchases by the referrer that started the visit."""
    return visits.referrer_credit(_good(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How visitors enter the site, move between its pages and leave."""
    return visits.page_transitions(_good(spark, data_dir))


def visitor_retention_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each week's new visitors that returns in every later week."""
    return visits.retention_by_week(_good(spark, data_dir))


def activity_by_product_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.activity_by_product_per_day(_good(spark, data_dir))


def product_totals_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.product_totals(_good(spark, data_dir))


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.conversion_rates(counts.product_totals(_good(spark, data_dir)))


def top_products_by_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_products_by_page_views(counts.product_totals(_good(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.preview(counts.activity_by_product(_good(spark, data_dir)))


def visitor_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.visitor_activity(_good(spark, data_dir))


def activity_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.activity_by(_good(spark, data_dir), "referrer")


def activity_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.activity_by(_good(spark, data_dir), "page")


def distinct_visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.distinct_visitors_by_product(_good(spark, data_dir))


def approx_distinct_visitors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_distinct_visitors_by_product(_good(spark, data_dir))


# ---------------------------------------------------------------- serving table


def _run_expecting_failure(run, what: str) -> None:
    try:
        run()
    except (PySparkException, Py4JJavaError, serving_table.KeyViolation) as err:
        if not isinstance(err, serving_table.KeyViolation) and "USER_RAISED_EXCEPTION" not in str(err):
            raise  # not the validation of the input
        log.warning("%s failed as designed on bad input: %s", what, str(err).splitlines()[0][:300])
    else:
        log.info("%s completed: the input was entirely good", what)


def batch_job_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict batch job; on a bad line it fails and the table stays as it was."""
    table = _serving_copy(spark, data_dir, "serving-strict")
    _run_expecting_failure(lambda: batch_jobs.batch_job_strict(spark, _log(spark, data_dir), table), "strict batch job")
    return serving_table.read(spark, table)


def batch_job_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _serving_copy(spark, data_dir, "serving-quarantine")
    batch_jobs.batch_job_with_quarantine(spark, _log(spark, data_dir), table, fresh_dir(spark, "quarantine"))
    return serving_table.read(spark, table)


def batch_job_external_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantining batch job against a table in a folder of ORC files."""
    path = {"path": fresh_dir(spark, "orc-store")}
    store = external_store.Store("orc", read_options=path, write_options=path)
    external_store.create(_served(spark, data_dir), store)
    batch_jobs.batch_job_to_store(spark, _log(spark, data_dir), store, fresh_dir(spark, "quarantine"))
    return external_store.read(spark, store)


def batch_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _serving_copy(spark, data_dir, "serving-upsert")
    rows = counts.activity_by_product(_good(spark, data_dir)).filter(F.col("product").isNotNull())
    serving_table.upsert(spark, table, rows)
    return serving_table.read(spark, table)


def serving_table_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    return _served(spark, data_dir).orderBy("product", "timestamp")


def serving_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product's served counts in ascending time order."""
    return _served(spark, data_dir).where(F.col("product") == HISTORY_PRODUCT).orderBy("timestamp")


def serving_table_lookup_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served counts of several products, each product's in ascending time order."""
    return serving_table.lookup(spark, _serving_copy(spark, data_dir, "serving-lookup"), LOOKUP_PRODUCTS)


def merged_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per product from the batch table up to a cutoff and from the topic after it."""
    return reports.merged_totals(batch_job_with_quarantine(spark, data_dir), messages.counted_events(_topic(spark, data_dir)), MERGE_CUTOFF_MS)


def serving_table_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    new = counts.activity_by_product(_good(spark, data_dir)).filter(F.col("product").isNotNull())
    return serving_table.change_report(_served(spark, data_dir), new)


def daily_batch_upsert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _serving_copy(spark, data_dir, "serving-daily")
    batch_jobs.daily_batch_upsert_runs(spark, _log(spark, data_dir), table, fresh_dir(spark, "quarantine"))
    return serving_table.read(spark, table)


# ---------------------------------------------------------------- messages


def json_decode_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.lenient(_topic(spark, data_dir))


def json_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.strict(_topic(spark, data_dir))


def message_value_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.value_text(_topic(spark, data_dir))


def json_encode_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _good(spark, data_dir).select(json_codec.encode().alias("value"))


def key_modulo_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.key_modulo_routing(_topic(spark, data_dir), 50)


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.quarantine(_topic(spark, data_dir))


def quarantine_reasons_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.quarantine_by_hour(_topic(spark, data_dir))


def repeated_payload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.repeated_payloads(_topic(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # The events feed both the first-seen table and the join: decode them once.
    shared_dir(spark)
    events = messages.counted_events(_topic(spark, data_dir)).checkpoint(eager=True)
    return messages.late_events(events)


def topic_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.offset_summary(_topic(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.ingest_lag_quantiles(messages.good_events(_topic(spark, data_dir)))


def activity_by_product_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.counts_from_messages(_topic(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.top_page_viewed(messages.good_events(_topic(spark, data_dir)))


def stream_table_batch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the stream serving table from the whole topic, in place of what it held."""
    table = fresh_dir(spark, "stream-table")
    serving_table.create(spark, table, _served(spark, data_dir), by_day=False)  # rows of an earlier, bad run
    batch_jobs.rebuild_stream_table(spark, _topic(spark, data_dir), table, fresh_dir(spark, "rebuild-quarantine"))
    return serving_table.read(spark, table)


# ---------------------------------------------------------------- landing tables


def topic_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_dir(spark, "topic-events")
    batch_jobs.topic_to_event_table(spark, _topic(spark, data_dir), table, fresh_dir(spark, "quarantine"))
    return batch_jobs.read_topic_event_table(spark, table)


def topic_to_event_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the topic as a stream into the day-partitioned event table."""
    table = fresh_dir(spark, "topic-events")
    batch_jobs.start_topic_landing_job(
        _topic_stream(spark, data_dir), table, fresh_dir(spark, "quarantine"), fresh_dir(spark, "checkpoint"), AVAILABLE_NOW
    ).awaitTermination()
    return batch_jobs.read_topic_event_table(spark, table)


def log_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table = fresh_dir(spark, "log-events")
    batch_jobs.log_to_event_table(spark, _log(spark, data_dir), table, fresh_dir(spark, "quarantine"))
    return batch_jobs.read_log_event_table(spark, table)


# ---------------------------------------------------------------- streams


def _lenient_job(spark: SparkSession, source: DataFrame, table: str) -> None:
    run = jobs.start_totals_job(
        source, table, fresh_dir(spark, "checkpoint"), fresh_dir(spark, "landing"), trigger=AVAILABLE_NOW
    )
    run.wait()


def stream_job_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _empty_stream_table(spark, "stream-table")
    _lenient_job(spark, _topic_stream(spark, data_dir), table)
    return serving_table.read(spark, table)


def stream_upsert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_job_lenient(spark, data_dir)


def stream_job_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict stream job; a bad payload stops it with an error."""
    table = _empty_stream_table(spark, "stream-table")

    def run() -> None:
        jobs.start_totals_job(
            _topic_stream(spark, data_dir), table, fresh_dir(spark, "checkpoint"), strict=True, trigger=AVAILABLE_NOW
        ).wait()

    _run_expecting_failure(run, "strict stream job")
    return serving_table.read(spark, table)


def stream_job_recount_fresh_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _empty_stream_table(spark, "stream-table")
    _lenient_job(spark, _topic_stream(spark, data_dir), table)
    _lenient_job(spark, _topic_stream(spark, data_dir), table)
    return serving_table.read(spark, table)


def stream_job_from_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _empty_stream_table(spark, "stream-table")
    starts = tables.read(spark, data_dir, tables.START_OFFSETS)
    _lenient_job(spark, topic.from_start_offsets(_topic_stream(spark, data_dir), starts), table)
    return serving_table.read(spark, table)


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "topic-copy")
    starts = tables.read(spark, data_dir, tables.START_OFFSETS)
    stream = topic.from_start_offsets(_topic_stream(spark, data_dir), starts)
    topic.start_copy(stream, out, fresh_dir(spark, "checkpoint"), AVAILABLE_NOW).awaitTermination()
    return tables.read_or_empty(spark, out, MESSAGE_SCHEMA).select(*MESSAGE_SCHEMA.fieldNames())


def _snapshot_totals(spark: SparkSession, source: DataFrame) -> DataFrame:
    """Runs running totals (null product kept) to the end; returns the final snapshot."""
    out = fresh_dir(spark, "running-totals")
    events = messages.good_events(source) if "reason" not in source.columns else source
    totals = jobs.running_totals(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", fresh_dir(spark, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(out)


def running_totals_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _snapshot_totals(spark, _topic_stream(spark, data_dir)).select(
        *[f.name for f in COUNTS_SCHEMA.fields]
    )


def microbatch_activity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "microbatch-counts")
    events = messages.good_events(_topic_stream(spark, data_dir))
    jobs.microbatch_counts(events, out, fresh_dir(spark, "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    return spark.read.parquet(out).select("batch_id", *[f.name for f in COUNTS_SCHEMA.fields])


# The project's stream statement, run over the view ``activity`` of each micro-batch.
STREAM_STATEMENT = (
    "SELECT product, timestamp, "
    "SUM(CASE WHEN action = 'page_view' THEN 1 ELSE 0 END) AS pageviewcount, "
    "SUM(CASE WHEN action = 'add_to_cart' THEN 1 ELSE 0 END) AS addtocartcount, "
    "SUM(CASE WHEN action = 'purchase' THEN 1 ELSE 0 END) AS purchasecount "
    "FROM activity GROUP BY product, timestamp"
)


def sql_over_microbatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream statement run over each micro-batch, and its counts added up over all of them."""
    out = fresh_dir(spark, "microbatch-sql")
    live_tables.start_sql_job(_topic_stream(spark, data_dir), STREAM_STATEMENT, out, fresh_dir(spark, "checkpoint"), AVAILABLE_NOW).awaitTermination()
    collected = tables.read_or_empty(spark, out, COUNTS_SCHEMA)
    return collected.groupBy("product", "timestamp").agg(*[F.sum(n).alias(n) for n in count_names()])


def stream_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 running totals after the last micro-batch."""
    out = fresh_dir(spark, "preview")
    live_tables.start_preview_job(_topic_stream(spark, data_dir), out, fresh_dir(spark, "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    return counts.preview(live_tables.read_preview(spark, out), 100)


def trending_products_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most page views of each hour."""
    out = fresh_dir(spark, "trending")
    live_tables.start_trending_job(_topic_stream(spark, data_dir), out, fresh_dir(spark, "checkpoint"), trigger=AVAILABLE_NOW).awaitTermination()
    return live_tables.read_trending(spark, out)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's table after its quarantine was replayed with unknown keys passed over."""
    table, checkpoint = _empty_stream_table(spark, "stream-table"), fresh_dir(spark, "checkpoint")
    landing, replay = fresh_dir(spark, "landing"), fresh_dir(spark, "replay")
    run = lambda: jobs.start_totals_job(
        _topic_stream(spark, data_dir), table, checkpoint, landing, trigger=AVAILABLE_NOW, replay_path=replay
    ).wait()
    run()
    jobs.replay_quarantine(spark, landing, replay)
    run()
    return serving_table.read(spark, table)


def publish_and_stream_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes every good log event once, then counts the new topic as a stream."""
    topic_dir = fresh_dir(spark, "topic-out")
    batch_jobs.publish_events(spark, _good(spark, data_dir), "activity-events-out", topic_dir)
    totals = _snapshot_totals(spark, topic.stream_messages(spark, topic_dir))
    return totals.select(
        "product", F.col("timestamp").alias("first_seen"), "pageviewcount", "addtocartcount", "purchasecount"
    )


def resample_activity_stream(spark: SparkSession, data_dir: str, draws: int = 200) -> DataFrame:
    """The first ``draws`` rows that the resampling stream sends; the stream is then stopped."""
    out = fresh_dir(spark, "resample-stream")
    stream = generate.resample_stream(_good(spark, data_dir), rows_per_second=50, seed=SEED)
    q = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", fresh_dir(spark, "checkpoint"))
        .trigger(processingTime="1 second")
        .start(out)
    )
    sent = {}
    while sum(sent.values()) < draws and not q.awaitTermination(1):  # raises the stream's error
        sent |= {p["batchId"]: p["numInputRows"] for p in q.recentProgress}
    q.stop()
    return spark.read.schema("seq bigint, " + ", ".join(
        f"{n} {'bigint' if n == 'timestamp' else 'string'}" for n in EVENT_FIELDS
    )).parquet(out).where(F.col("seq") < draws)


# ---------------------------------------------------------------- generate, publish


def csv_activity_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "written-log")
    batch_jobs.write_log(_good(spark, data_dir), path)
    return click_log.good_events(click_log.read_log_files(spark, path))


def resample_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.resample(_good(spark, data_dir), seed=SEED)


def ingest_time_restamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.restamp(_good(spark, data_dir), RESTAMP_CLOCK_MS)


def _published(spark: SparkSession, path: str) -> DataFrame:
    return topic.read_messages(spark, path).select("topic", "partition", "offset", "key", "value")


def replay_log_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "topic-replay")
    batch_jobs.replay_log_to_topic(spark, _good(spark, data_dir), path, start_ms=REPLAY_START_MS, seed=SEED)
    return _published(spark, path)


def topic_publish_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "topic-out")
    batch_jobs.publish_events(spark, _good(spark, data_dir), "activity-events-out", path, n_partitions=4)
    return _published(spark, path)


def routed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_dir(spark, "topic-routed")
    batch_jobs.routed_publish(spark, _topic(spark, data_dir), path)
    return _published(spark, path)


# ---------------------------------------------------------------- reports


def unknown_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unknown_actions(_good(spark, data_dir), messages.good_events(_topic(spark, data_dir)))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconciliation(_good(spark, data_dir), messages.good_events(_topic(spark, data_dir)))


def referrer_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.referrer_coverage(
        tables.read(spark, data_dir, tables.REFERRER_CATALOG),
        _good(spark, data_dir),
        messages.good_events(_topic(spark, data_dir)),
    )

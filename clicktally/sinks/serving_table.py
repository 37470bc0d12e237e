"""Keyed serving tables on Parquet: create, read back, look up and upsert.

A serving table holds count rows under a primary key.  Writes replace rows
with the same key and leave all others untouched, like a key-value store's
upsert.  The table is a Parquet folder partitioned by ``bucket =
pmod(xxhash64(product), n_buckets)`` and, for tables keyed by (product,
timestamp), first by ``day``, the UTC day of the key's timestamp.  So

* a lookup of one product reads one bucket of each day (partition pruning);
* an upsert rewrites only the (day, bucket) partitions its rows fall in: it
  reads those partitions, drops the rows whose key is written (left anti
  join), adds the new rows and writes the result with a dynamic partition
  overwrite, which swaps the partitions in when all of them are written.  A
  daily batch touches a few days, not the whole history.

Every write first checks the whole batch for null and repeated keys and
fails before the table is touched.  Writing the same rows twice leaves the
table as after the first write, so a micro-batch delivered twice is
harmless.  The table has a single writer; concurrent upserts are not
coordinated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktally.functions.counting import utc_day
from clicktally.schema import COUNTS_SCHEMA
from clicktally.workspace import working_dir

BUCKET = "bucket"
DAY = "day"
LAYOUT_DIR = "_layout"
LAYOUT = "n_buckets int, key array<string>, by_day boolean"
DEFAULT_BUCKETS = 16
# Day-partitioned tables size their buckets so a partition holds about this many rows.
TARGET_ROWS_PER_PARTITION = 2_000_000
COUNT_COLUMNS = [f.name for f in COUNTS_SCHEMA.fields]


def _table_schema(by_day: bool) -> T.StructType:
    extra = [T.StructField(DAY, T.LongType())] if by_day else []
    return T.StructType(COUNTS_SCHEMA.fields + extra + [T.StructField(BUCKET, T.IntegerType())])


def _partition_columns(by_day: bool) -> list[str]:
    return [DAY, BUCKET] if by_day else [BUCKET]


def _layout(spark: SparkSession, path: str) -> tuple[int, bool]:
    row = spark.read.schema(LAYOUT).parquet(f"{path}/{LAYOUT_DIR}").first()
    return int(row["n_buckets"]), bool(row["by_day"])


def _scan(spark: SparkSession, path: str, by_day: bool | None = None) -> DataFrame:
    if by_day is None:
        by_day = _layout(spark, path)[1]
    return spark.read.schema(_table_schema(by_day)).parquet(path)


def _size_buckets(rows: DataFrame) -> int:
    day = utc_day(F.col("timestamp"))
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(day).alias("days")).first()
    per_day = (stats["n"] or 0) / max(1, stats["days"] or 1)
    return int(max(1, -(-per_day // TARGET_ROWS_PER_PARTITION)))


def _with_partitions(rows: DataFrame, n_buckets: int, by_day: bool) -> DataFrame:
    placed = rows.select(*COUNT_COLUMNS)
    if by_day:
        placed = placed.withColumn(DAY, utc_day(F.col("timestamp")))
    return placed.withColumn(BUCKET, bucket_of(F.col("product"), n_buckets))


def only_partitions_of(stored: DataFrame, rows: DataFrame, columns: list[str], work: str) -> DataFrame:
    """The rows of a partitioned table in the partitions that ``rows`` fall in.

    The partitions' names are written to ``work`` first: such a small table
    is broadcast, and Spark then leaves the other partitions' files unread.
    """
    names = rows.select(*columns).distinct().withColumn("written", F.lit(1))
    names.write.parquet(work)
    # Spark prunes only by tables that have a filter; this one keeps every row.
    names = rows.sparkSession.read.schema(names.schema).parquet(work).where("written > 0").select(*columns)
    return stored.join(names, columns, "left_semi")


def _touched_partitions(spark: SparkSession, path: str, rows: DataFrame, by_day: bool) -> DataFrame:
    """The table's rows in the partitions that ``rows`` fall in; Spark lists no other partition's files."""
    parts, schema = _partition_columns(by_day), _table_schema(by_day)
    # Names of partitions only, which the driver also holds to swap them in.
    names = ["/".join(f"{c}={r[c]}" for c in parts) for r in rows.select(*parts).distinct().collect()]
    folder = spark._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark._jsc.hadoopConfiguration())
    stored = [f"{path}/{name}" for name in names if files.exists(folder(f"{path}/{name}"))]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*stored)


class KeyViolation(ValueError):
    """A write holds a null key or the same key twice."""


def bucket_of(product, n_buckets: int):
    """Bucket number of a product column or literal."""
    return F.pmod(F.xxhash64(product), F.lit(n_buckets)).cast("int")


def validate_keys(rows: DataFrame, key: tuple[str, ...], never_null: tuple[str, ...] = ()) -> bool:
    """Raises KeyViolation on a repeated key or a null in it or in ``never_null``; returns whether there are rows.

    One aggregation job: rows are grouped by key (partial counts first, so
    a hot key costs one partial row per map task), and the per-key counts
    and null flags are folded into a single result row.
    """
    any_null = F.lit(False)
    for k in {*key, *never_null}:
        any_null = any_null | F.col(k).isNull()
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
    summary = per_key.agg(F.max("_n").alias("max_n"), F.max("_null").alias("has_null")).first()
    if summary["has_null"]:
        raise KeyViolation(f"write holds a null key in {key}")
    if summary["max_n"] is not None and summary["max_n"] > 1:
        raise KeyViolation(f"write holds a repeated key in {key}")
    return summary["max_n"] is not None


def create(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: tuple[str, ...] = ("product", "timestamp"),
    n_buckets: int | None = None,
    by_day: bool | None = None,
) -> None:
    """Writes a new table at ``path`` holding ``rows`` (keys validated).

    ``by_day`` (default: when the key holds ``timestamp``) partitions the
    table by the UTC day of each row's timestamp ahead of the bucket.
    Without ``n_buckets``, a day-partitioned table takes enough buckets for
    about TARGET_ROWS_PER_PARTITION rows per (day, bucket), from one count
    of its rows and days; other tables take DEFAULT_BUCKETS.
    """
    if by_day is None:
        by_day = "timestamp" in key
    validate_keys(rows, key)
    if n_buckets is None:
        n_buckets = _size_buckets(rows) if by_day else DEFAULT_BUCKETS
    (
        _with_partitions(rows, n_buckets, by_day)
        .hint("rebalance", *_partition_columns(by_day))
        .write.mode("overwrite")
        .partitionBy(*_partition_columns(by_day))
        .parquet(path)
    )
    spark.createDataFrame(
        [(n_buckets, list(key), by_day)], LAYOUT
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/{LAYOUT_DIR}")


def create_empty(spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS, key=("product",)) -> None:
    create(spark, path, spark.createDataFrame([], COUNTS_SCHEMA), key=key, n_buckets=n_buckets)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the table, count columns in their stored order."""
    return _scan(spark, path).select(*COUNT_COLUMNS)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """All rows, each product's rows together and in ascending time order."""
    return read(spark, path).orderBy("product", "timestamp")


def product_history(spark: SparkSession, path: str, product: str) -> DataFrame:
    """One product's rows in ascending time order; reads only its bucket."""
    n_buckets, by_day = _layout(spark, path)
    wanted = bucket_of(F.lit(product), n_buckets)
    return (
        _scan(spark, path, by_day)
        .filter((F.col(BUCKET) == wanted) & (F.col("product") == F.lit(product)))
        .select(*COUNT_COLUMNS)
        .orderBy("timestamp")
    )


def lookup(spark: SparkSession, path: str, products: list[str]) -> DataFrame:
    """The rows of all listed products, each product's together and in ascending time order.

    Only the buckets that a listed product falls in are read: at most one per
    product.  A repeated name counts once; one without rows gives none.
    """
    n_buckets, by_day = _layout(spark, path)
    names = spark.createDataFrame([(p,) for p in set(products)], "product string")
    # At most ``n_buckets`` numbers.
    buckets = [r[0] for r in names.select(bucket_of(F.col("product"), n_buckets)).distinct().collect()]
    found = _scan(spark, path, by_day).filter(F.col(BUCKET).isin(buckets)).join(names, "product", "left_semi")
    return found.select(*COUNT_COLUMNS).repartition("product").sortWithinPartitions("product", "timestamp")


def upsert(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    key: tuple[str, ...] = ("product", "timestamp"),
    replace_by: tuple[str, ...] | None = None,
    staged: bool = False,
) -> None:
    """Writes ``rows`` into the table, replacing rows that share a key.

    ``replace_by`` names the columns that decide which old rows a new row
    replaces (default: ``key``).  A stream table keyed by product uses
    ``("product",)`` so that a product never keeps an older row.  ``staged``
    says that ``rows`` are read from files that the caller has written for
    this upsert, so that they need no staging here.
    """
    replace_by = replace_by or key
    n_buckets, by_day = _layout(spark, path)
    parts, schema = _partition_columns(by_day), _table_schema(by_day)
    with working_dir(spark, "upsert") as work:
        new = _with_partitions(rows, n_buckets, by_day)
        if not staged:
            # Materialise the batch once; validation and the merge both read it.
            new.write.parquet(f"{work}/new")
            new = spark.read.schema(schema).parquet(f"{work}/new")
        if not validate_keys(new, key, never_null=("product", "timestamp")):
            return
        old = _touched_partitions(spark, path, new, by_day)
        kept = old.join(new.select(*parts, *replace_by), [*parts, *replace_by], "left_anti")
        # Rebalance: AQE sizes the write tasks, so each partition gets few files.
        merged = kept.select(*schema.fieldNames()).unionByName(new).hint("rebalance", *parts)
        # A dynamic overwrite may read what it replaces: partitions are swapped after the last row is written.
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def change_report(old: DataFrame, new: DataFrame, key: tuple[str, ...] = ("product", "timestamp")) -> DataFrame:
    """Per key in either table: 'added', 'kept', 'unchanged' or 'replaced'.

    'unchanged' needs all three counts equal and non-null on both sides.
    """
    counts = ["pageviewcount", "addtocartcount", "purchasecount"]
    o = old.select(*key, *[F.col(c).alias(f"_old_{c}") for c in counts], F.lit(True).alias("_in_old"))
    n = new.select(*key, *[F.col(c).alias(f"_new_{c}") for c in counts], F.lit(True).alias("_in_new"))
    joined = o.join(n, list(key), "full_outer")
    same = F.lit(True)
    for c in counts:
        same = same & F.coalesce(F.col(f"_old_{c}") == F.col(f"_new_{c}"), F.lit(False))
    status = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("kept"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("replaced"))
    )
    return joined.select(*key, status.alias("status"))

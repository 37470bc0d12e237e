"""Count tables in a store that is known only by its format and options.

Any format that Spark reads and writes will do, such as a database connector
or a folder of ORC files.  Rows are replaced by key either by the store itself
(``replaces_keys``, as key-value databases do) or by rewriting the table.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clicktally.schema import COUNTS_SCHEMA
from clicktally.sinks import serving_table
from clicktally.workspace import working_dir

log = logging.getLogger(__name__)

KEY = ("product", "timestamp")


@dataclass(frozen=True)
class Store:
    """A table of counts: its format, and the options to read and to write it.

    ``replaces_keys`` says that appending a row to the store replaces the one
    with the same key.
    """

    format: str
    read_options: dict[str, str] = field(default_factory=dict)
    write_options: dict[str, str] = field(default_factory=dict)
    replaces_keys: bool = False


def read(spark: SparkSession, store: Store) -> DataFrame:
    return spark.read.format(store.format).options(**store.read_options).load().select(*COUNTS_SCHEMA.fieldNames())


def _write(rows: DataFrame, store: Store, mode: str) -> None:
    rows.write.format(store.format).options(**store.write_options).mode(mode).save()


def create(rows: DataFrame, store: Store) -> None:
    """Writes ``rows`` as the whole table."""
    serving_table.validate_keys(rows, KEY)
    _write(rows.select(*COUNTS_SCHEMA.fieldNames()), store, "overwrite")


def upsert(spark: SparkSession, store: Store, rows: DataFrame) -> None:
    """Replaces or adds ``rows`` by (product, timestamp); a null or repeated key fails before anything is written.

    A store that does not replace keys itself is rewritten from a full copy
    under the session's checkpoint folder, which stays there if writing fails.
    """
    columns = COUNTS_SCHEMA.fieldNames()
    with working_dir(spark, "store-upsert") as work:
        rows.select(*columns).write.parquet(f"{work}/new")
        new = spark.read.schema(COUNTS_SCHEMA).parquet(f"{work}/new")
        serving_table.validate_keys(new, KEY)
        if store.replaces_keys:
            _write(new, store, "append")
            return
        old = read(spark, store).join(new.select(*KEY), list(KEY), "left_anti").select(*columns)
        old.unionByName(new).write.parquet(f"{work}/table")
        log.info("The whole table is kept in %s/table until it is written.", work)
        _write(spark.read.schema(COUNTS_SCHEMA).parquet(f"{work}/table"), store, "overwrite")

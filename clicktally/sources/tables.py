"""Named input tables of a data folder.

A data folder holds one Parquet table per input: ``click_log``,
``topic_messages``, ``start_offsets``, ``product_catalog``,
``referrer_catalog`` and ``served_batch_counts``.  Readers select the
columns they use so that Parquet scans read only those.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CLICK_LOG = "click_log"
TOPIC_MESSAGES = "topic_messages"
START_OFFSETS = "start_offsets"
PRODUCT_CATALOG = "product_catalog"
REFERRER_CATALOG = "referrer_catalog"
SERVED_BATCH_COUNTS = "served_batch_counts"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows where no job has written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

"""Working folders for staged writes, checkpoints and stream state.

Jobs that stage data or keep stream state need a folder every executor can
reach.  It is taken from the session's ``spark.checkpoint.dir`` (the folder
Spark itself uses for ``DataFrame.checkpoint``); nothing here falls back to
a machine-local folder on a cluster (in local mode, where driver and
executors share one disk, an unset folder is replaced by a new temporary
one).  Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: set it to a folder that every executor can reach"
            )
        # Local mode only: driver and executors share this machine's disk.
        folder = tempfile.mkdtemp(prefix="clicktally-")
        logging.getLogger(__name__).warning("spark.checkpoint.dir unset; using %s (local mode)", folder)
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder, named for ``label``."""
    return f"{shared_dir(spark)}/clicktally-{label}-{uuid.uuid4().hex[:12]}"


def discard(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made with :func:`fresh_dir`."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def working_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A new folder for one job's staged data, deleted when the job succeeds and kept when it fails."""
    path = fresh_dir(spark, label)
    yield path
    discard(spark, path)

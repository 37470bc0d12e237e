"""Small frames built by tests."""

from __future__ import annotations


def log_frame(spark, lines, source_file="t.csv"):
    """A click-log table of the given lines, all from one file."""
    return spark.createDataFrame([(line, source_file) for line in lines], "line string, source_file string")

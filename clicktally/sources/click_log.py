"""Readers for the CSV click log.

The log arrives as a table of text lines (``line``, ``source_file``), one row
per line of a log file, or as CSV files on disk.  Every reader here parses a
line with :func:`clicktally.functions.csv_line.parse_tokens`, so the batch job,
the quarantine and all reports agree on which lines are good:

* a good line is non-empty, well formed under RFC 4180 quoting, has exactly
  eight fields, and its first field is a base-10 integer within 64 bits;
* an empty unquoted field is null, any other text is kept exactly.

Validation is a filter on ``line``, so it runs on every line whatever
columns a caller later selects; column pruning cannot switch it off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.functions import csv_line
from clicktally.functions.checks import raise_when
from clicktally.schema import EVENT_FIELDS, LOG_LINE_SCHEMA, TEXT_FIELDS


def file_name(path: Column) -> Column:
    """The name at the end of a file's URL, with its escapes decoded; a plus sign stays one."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Log lines stored as a Parquet table of (line, source_file)."""
    return spark.read.parquet(path).select("line", "source_file")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Log lines of the text files under ``path``, with each line's file name.

    Lines are read as UTF-8 text, not through the CSV reader, because the
    CSV reader pads and truncates rows and skips validation of columns that
    a query does not select.
    """
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").alias("line"),
            file_name(F.col("_metadata.file_path")).alias("source_file"),
        )
    )


def with_parse(log: DataFrame) -> DataFrame:
    """Adds the parse struct ``p`` (see ``csv_line.parse_tokens``) to each line.

    The tokens are produced by a one-row generator.  Catalyst does not push
    filters or collapse projections through a generator, so the tokenizer
    runs once per line however many fields and checks read its result.
    """
    one_row = F.array(F.struct(csv_line.tokens(F.col("line")).alias("_toks")))
    tokenized = log.select("*", F.inline(one_row))
    return tokenized.withColumn("p", csv_line.parse_tokens(F.col("line"), F.col("_toks"))).drop("_toks")


def _typed_fields(keep: tuple[str, ...] = ()) -> list[Column]:
    return [F.col(k) for k in keep] + [F.col("p.ts").alias("timestamp")] + [
        F.col(f"p.fields.{name}").alias(name) for name in TEXT_FIELDS
    ]


def good_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the good lines; bad and empty lines are dropped.

    ``keep`` names columns of ``log`` (such as ``source_file``) carried in
    front of the eight event fields.
    """
    return with_parse(log).filter(F.col("p.reason").isNull()).select(*_typed_fields(keep))


def bad_lines(log: DataFrame) -> DataFrame:
    """Quarantine rows: every non-empty line that is not good, with the reason."""
    return (
        with_parse(log)
        .filter(F.col("p.reason").isNotNull() & (F.col("p.reason") != "empty"))
        .select(
            "line",
            "source_file",
            F.col("p.reason").alias("reason"),
            F.col("p.n_fields").alias("n_fields"),
        )
    )


def strict_events(log: DataFrame) -> DataFrame:
    """Typed events of a log that must be entirely good.

    Empty lines are skipped.  Any other bad line raises an error naming its
    file and reason, whichever columns are selected and even for a count.
    """
    parsed = with_parse(log).filter(F.col("p.reason").isNull() | (F.col("p.reason") != "empty"))
    message = F.concat(
        F.lit("bad click log line in "),
        F.coalesce(F.col("source_file"), F.lit("?")),
        F.lit(" ("),
        F.col("p.reason"),
        F.lit("): "),
        F.substring(F.col("line"), 1, 200),
    )
    return parsed.filter(raise_when(F.col("p.reason").isNotNull(), message)).select(*_typed_fields())


def scan_fields(log: DataFrame) -> DataFrame:
    """Eight string columns per non-empty line, as a fixed-width CSV reader gives.

    Short rows are padded with nulls, fields past the eighth are dropped and
    nothing is validated.
    """
    return (
        with_parse(log)
        .filter(F.col("line") != "")
        .select(*[F.col(f"p.fields.{name}").alias(name) for name in EVENT_FIELDS])
    )


def typed_projection(scanned: DataFrame) -> DataFrame:
    """Names the eight scanned columns and parses the first as a 64-bit time.

    A null, empty or non-integer time raises an error, also when the caller
    selects only other columns or only counts rows.
    """
    ts = csv_line.parse_long(F.col("timestamp"))
    message = F.concat(
        F.lit("event time is not a 64-bit integer: "), F.coalesce(F.col("timestamp"), F.lit("null"))
    )
    return scanned.filter(raise_when(ts.isNull(), message)).select(
        ts.alias("timestamp"), *[F.col(name) for name in TEXT_FIELDS]
    )


def split_rule_events(log: DataFrame) -> DataFrame:
    """Events kept by the replay loader's rule: split at every comma, keep 8 pieces.

    Quoting is ignored, so lines with a quoted comma are dropped and quote
    characters stay in the values.  The time is parsed when it is an
    integer and null otherwise; it never causes a drop.
    """
    pieces = csv_line.split_on_every_comma(F.col("line"))
    with_pieces = log.select(pieces.alias("pieces")).filter(F.size("pieces") == len(EVENT_FIELDS))

    def piece(i: int) -> Column:
        value = F.get(F.col("pieces"), i)
        return F.when(value != "", value)

    return with_pieces.select(
        csv_line.parse_long(piece(0)).alias("timestamp"),
        *[piece(i + 1).alias(name) for i, name in enumerate(TEXT_FIELDS)],
    )


__all__ = [
    "LOG_LINE_SCHEMA",
    "bad_lines",
    "good_events",
    "read_log_files",
    "read_log_table",
    "scan_fields",
    "split_rule_events",
    "strict_events",
    "typed_projection",
    "with_parse",
]

"""Record layouts shared by every job.

A click event has eight fields; the CSV log binds them by position and a
topic message's JSON payload binds them by name.  Count tables carry one
counter per known action.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of a click event, in log-line order.
EVENT_FIELDS = (
    "timestamp",
    "referrer",
    "action",
    "previewspage",
    "visitor",
    "page",
    "product",
    "properties",
)
TEXT_FIELDS = EVENT_FIELDS[1:]

# The three actions that are counted; matching is exact and case-sensitive.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
ACTIONS = (PAGE_VIEW, ADD_TO_CART, PURCHASE)

# Counter column for each action, in result-column order.
COUNT_COLUMNS = (
    ("pageviewcount", PAGE_VIEW),
    ("addtocartcount", ADD_TO_CART),
    ("purchasecount", PURCHASE),
)

EVENT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
)


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("pageviewcount", T.LongType()),
        T.StructField("addtocartcount", T.LongType()),
        T.StructField("purchasecount", T.LongType()),
    ]
)

# Columns as a topic source delivers them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LOG_LINE_SCHEMA = T.StructType(
    [T.StructField("line", T.StringType()), T.StructField("source_file", T.StringType())]
)

DAY_MS = 86_400_000

"""Clickstream analytics on Spark.

Counts page views, add-to-carts and purchases per product from a CSV click
log (batch) and from a topic of JSON messages (stream), validates and
quarantines bad input, upserts results into keyed serving tables, and
generates or resamples click events for load tests.
"""

from clicktally import schema

__all__ = ["schema"]

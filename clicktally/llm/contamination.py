"""Benchmark items that leaked into training documents.

An item has leaked into a document that holds at least ``THRESHOLD`` of the
item's shingles (runs of five words, compared without case or punctuation).
Items are short and documents long, so their plain similarity is tiny;
containment is estimated from the item's side instead.  Each item keeps, for
every one of ``HASHES`` hash functions, the shingle with the smallest value
(its MinHash sketch).  A document that contains the share c of the item
contains each of these with probability c, whatever else it holds.  Items
are partitioned by size in powers of two, and a partition is searched only
in documents long enough to contain that much of its smallest item.
Candidates are then verified by counting the item's shingles exactly.

Defined cases: items and documents under five words, or null, never match;
equal texts share one search, so repeated rows and ids get the same answer.
Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.sizes import small_side
from clicktally.workspace import shared_dir

SHINGLE = 5
THRESHOLD = 0.8
HASHES = 16
#: Sketch shingles a candidate must hold. At containment 0.8, an item is
#: missed with probability 2e-7.
LEAST_HASHES = 4


def text_key(text: Column) -> Column:
    """What identifies a text: equal texts have equal keys."""
    return F.sha2(text, 256)


def shingled(texts: DataFrame, *keys: str) -> DataFrame:
    """One row per shingle of ``text``: the keys, size (the text's number of shingles), hash, shingle."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    runs = (
        texts.select(*keys, words.alias("words"))
        .where(F.size("words") >= SHINGLE)
        .select(*keys, "words", F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE)).alias("at"))
    )
    run = [F.get("words", F.col("at") + i) for i in range(SHINGLE)]
    return runs.select(*keys, (F.size("words") - (SHINGLE - 1)).alias("size"), F.xxhash64(*run).alias("hash"), F.concat_ws(" ", *run).alias("shingle"))


def item_sketches(item_shingles: DataFrame) -> DataFrame:
    """MinHash sketches: one row per item and hash function, with the item's size and size partition."""
    sets = item_shingles.groupBy("item_id").agg(F.collect_set("hash").alias("hashes"))
    least = F.transform(
        F.sequence(F.lit(1), F.lit(HASHES)),
        lambda i: F.array_min(F.transform("hashes", lambda h: F.struct(F.xxhash64(h, i).alias("value"), h.alias("hash"))))["hash"],
    )
    size = F.size("hashes")
    return sets.select(
        "item_id",
        size.alias("item_size"),
        F.pow(F.lit(2), F.floor(F.log2(size))).cast("long").alias("partition_size"),
        F.explode(least).alias("hash"),
    )


def leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Leaked items by text: text_key, item_id, shared, item_size, containment.

    ``documents`` needs ``text``; ``items`` needs ``item_id`` and ``text``.
    """
    shared_dir(documents.sparkSession)
    of_items = shingled(items.select("item_id", "text"), "item_id").select("item_id", "hash", "shingle").distinct().checkpoint()
    watched = small_side(of_items.select(F.col("hash").alias("watched")).distinct().checkpoint(), row_bytes=32)

    # The one pass over the documents keeps only shingles that some item has.
    texts = documents.select("text", text_key(F.col("text")).alias("text_key")).where("text is not null")
    found = (
        shingled(texts, "text_key")
        .join(watched, F.col("hash") == F.col("watched"))
        .select("text_key", "size", "hash", "shingle")
        .distinct()
        .checkpoint()
    )
    candidates = (
        found.join(item_sketches(of_items), "hash")
        .where(F.col("size") >= F.col("partition_size") * THRESHOLD)
        .groupBy("text_key", "item_id", "item_size")
        .agg(F.count("*").alias("hits"))
        .where(F.col("hits") >= LEAST_HASHES)
        .drop("hits")
    )
    return (
        candidates.join(of_items, "item_id")
        .join(found.drop("size"), ["text_key", "hash", "shingle"])
        .groupBy("text_key", "item_id", "item_size")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= F.col("item_size") * THRESHOLD)
        .select("text_key", "item_id", "shared", F.col("item_size").cast("long").alias("item_size"), (F.col("shared") / F.col("item_size")).alias("containment"))
    )


def leaked_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Every leaked item with the ids of the documents that hold it."""
    found = leaks(documents, items).checkpoint()
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    return keyed.join(small_side(found, row_bytes=150), "text_key").select("doc_id", "item_id", "shared", "item_size", "containment")


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; a null text holds none."""
    found = leaks(documents, items).select(F.col("text_key").alias("_leaked")).distinct().checkpoint()
    return documents.join(small_side(found, row_bytes=130), text_key(documents["text"]) == F.col("_leaked"), "left_anti")

"""Near-duplicate documents: pairs of texts whose word shingles are 0.8 similar or more.

The similarity of two texts is the Jaccard index of their sets of five-word
shingles, compared without case or ASCII punctuation.

1. Every text gets a MinHash signature and the digest of its shingle set.
   Texts with equal sets form one class, and only one of them goes on.
2. Classes that share a band of the signature meet in a bucket.  Pairs are
   compared a few MinHash values at a time; a pair goes as soon as the
   posterior probability that its similarity reaches the threshold falls
   below ``TOLERANCE`` (a Beta posterior under a uniform prior).  Survivors
   join classes into neighbourhoods.
3. Within a neighbourhood, the survivors are verified on the exact shingle
   sets.  Verified links are counted for every document and join documents
   into groups.

No step lists all pairs: a task compares one block of a bucket or
neighbourhood with another and returns one row per class.

Defined cases: texts with fewer than five words, or null, have no shingles;
they are in a group of their own, or with the texts whose words are equal
where there are any words.  Rows with the same doc_id and different texts are
judged separately.  Rows without a doc_id come after all others in a group.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.llm.columns import text_column
from clicktally.llm.components import components
from clicktally.llm.sizes import small_side
from clicktally.workspace import shared_dir

SHINGLE = 5
THRESHOLD = 0.8
HASHES, BAND = 80, 4
STEP = 16
TOLERANCE = 1e-4
#: Classes that one task compares with as many others, by signature and by text.
SIGNATURES, TEXTS = 4_000, 1_000
#: Signatures compared at once with a whole block, which bounds the pairs in memory.
TILE = 250

_rng = np.random.default_rng(2024)
FACTORS = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
SEPARATORS = bytes(range(33)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\x7f"
TO_WORDS = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of BASE from 1 on, and their inverses, modulo 2**64."""
    return tuple(np.multiply.accumulate(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


def words(text: str | None) -> bytes:
    """The text's words in lower case, one space after each."""
    plain = b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(TO_WORDS).split())
    return plain + b" " if plain else b""


def shingle_set(plain: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words.

    The hash of a run is a difference of running sums over the bytes, so the
    cost does not depend on the words' number or length.
    """
    data = np.frombuffer(plain, np.uint8)
    ends = np.flatnonzero(data == 32) + 1
    if len(ends) < SHINGLE:
        return np.zeros(0, np.uint64)
    size = 1 << (len(data) - 1).bit_length()  # few distinct sizes, so the powers are kept
    powers, inverses = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * inverses[: len(data)])])
    starts = np.concatenate([[0], ends[: -SHINGLE]])
    stops = ends[SHINGLE - 1 :]
    # Each byte is now weighed by its distance from the run's end, wherever the run stands.
    raw = (sums[stops] - sums[starts]) * powers[stops - 1]
    raw ^= raw >> np.uint64(29)
    raw *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(raw ^ (raw >> np.uint64(32)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set, as 32 bits."""
    out = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        values = shingles[at : at + 4096] * FACTORS[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return (out >> np.uint64(32)).astype(np.uint32)


@cache
def least_matches(compared: int) -> int:
    """Matches among ``compared`` MinHash values below which a pair is dropped.

    With m matches of n and a uniform prior, the similarity's posterior is
    Beta(m + 1, n - m + 1); its share above the threshold is summed on a grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    for m in range(compared + 1):
        density = np.exp(m * np.log(grid) + (compared - m) * np.log1p(-grid) + compared * 0.5)
        if density[grid >= THRESHOLD].sum() >= TOLERANCE * density.sum():
            return m
    return compared


def survivors(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of signatures that the incremental comparison keeps, as row numbers."""
    columns = np.ascontiguousarray(left[:, :STEP].T), np.ascontiguousarray(right[:, :STEP].T)
    matches = np.zeros((len(left), len(right)), np.uint8)
    for a, b in zip(*columns):
        matches += a[:, None] == b
    i, j = np.nonzero(matches >= least_matches(STEP))
    found = matches[i, j].astype(np.int32)
    for at in range(STEP, HASHES, STEP):
        found += (left[i, at : at + STEP] == right[j, at : at + STEP]).sum(axis=1)
        keep = found >= least_matches(at + STEP)
        i, j, found = i[keep], j[keep], found[keep]
    return i, j


def _blocks(frame: DataFrame, key: str, most: int) -> DataFrame:
    """Members of each key's group in blocks of about ``most``: every pair of blocks of a key is one group (key, a, b).

    A row carries its own block in ``block``.  Groups of one member are left out.
    """
    sizes = frame.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key, F.ceil(F.col("n") / most).alias("blocks"))
    own = frame.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
    pairs = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return own.select("*", pairs.alias("other")).withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("blocks", "other")


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that meet in this group; the same rows twice on the diagonal."""
    block, a, b = (table[c].to_numpy() for c in ("block", "a", "b"))
    return np.flatnonzero(block == a), np.flatnonzero(block == b)


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)


def _smallest(classes: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each class, the smallest class it is linked to through these pairs, itself included."""
    label = np.arange(len(classes))
    order = np.argsort(classes, kind="stable")
    place = np.empty_like(order)
    place[order] = label
    label = place.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = np.minimum(label, label[order[label]])
        if (label == before).all():
            return classes[order[label]]


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash, set_key (equal for equal shingle sets), signature (null without shingles)."""
    kind = pa.struct([("set_key", pa.binary()), ("signature", pa.binary())])

    def each(texts: list) -> list:
        out = []
        for text in texts:
            plain = words(text)
            shingles = shingle_set(plain)
            known = len(shingles) > 0
            key = hashlib.blake2b(shingles.tobytes() if known else b"words" + plain, digest_size=16).digest()
            out.append({"set_key": key if plain else None, "signature": signature(shingles).tobytes() if known else None})
        return out

    sketch = text_column(lambda: each, "struct<set_key: binary, signature: binary>", kind)
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch(F.col("text")).alias("s")).select("doc_id", "text_hash", "s.*")


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links between classes (class, signature) that the incremental comparison keeps: low, high.

    Buckets are found on their keys alone; signatures travel only to buckets that classes share.
    """
    bands = [F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * BAND * i, 4 * BAND)) for i in range(HASHES // BAND)]
    shared = _blocks(classes.select("class", F.explode(F.array(*bands)).alias("bucket")), "bucket", SIGNATURES)

    def compare(table: pa.Table) -> pa.Table:
        left, right = _sides(table)
        signatures, ids = _signatures(table), table["class"].to_numpy()
        others = signatures[right]
        ends = []
        for at in range(0, len(left), TILE):
            i, j = survivors(signatures[left[at : at + TILE]], others)
            low = _smallest(ids, left[at + i], right[j])
            high = np.flatnonzero(low < ids)
            ends.append((low[high], ids[high]))
        # The tiles' links are between ids; the smallest id stands for each part of the block.
        low, high = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*ends) if ends else ((), ())))
        order = np.argsort(ids, kind="stable")
        low = _smallest(ids, order[np.searchsorted(ids, low, sorter=order)], order[np.searchsorted(ids, high, sorter=order)])
        linked = low < ids
        return pa.table({"low": low[linked], "high": ids[linked]})

    compared = shared.join(classes.select("class", "signature"), "class")
    return compared.groupBy("bucket", "a", "b").applyInArrow(compare, "low long, high long").distinct()


def exact_links(members: DataFrame) -> DataFrame:
    """Verified links within neighbourhoods: class, low (smallest linked class), links (in documents).

    ``members``: neighbourhood, class, copies, signature, text.
    """

    def verify(table: pa.Table) -> pa.Table:
        left, right = _sides(table)
        signatures, ids, copies = _signatures(table), table["class"].to_numpy(), table["copies"].to_numpy()
        i, j = survivors(signatures[left], signatures[right])
        i, j = left[i], right[j]
        keep = ids[i] < ids[j] if table["a"][0] == table["b"][0] else ids[i] != ids[j]
        i, j = i[keep], j[keep]
        sets = [shingle_set(words(text)) for text in table["text"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = np.zeros(len(i), np.int64)
        order = np.argsort(i, kind="stable")
        for run in np.split(order, np.flatnonzero(np.diff(i[order])) + 1) if len(order) else ():
            own, others = sets[i[run[0]]], [sets[k] for k in j[run]]
            values = np.concatenate(others)
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            shared[run] = np.add.reduceat(own[at] == values, np.cumsum([0, *map(len, others[:-1])]))
        near = shared >= THRESHOLD * (sizes[i] + sizes[j] - shared)
        i, j = i[near], j[near]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        found = links > 0
        return pa.table({"class": ids[found], "low": _smallest(ids, i, j)[found], "links": links[found].astype(np.int64)})

    return _blocks(members, "neighbourhood", TEXTS).groupBy("neighbourhood", "a", "b").applyInArrow(verify, "class long, low long, links long")


def grouped(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, head, n_links.

    ``head`` is the document that stands for the group which verified links
    join: a struct of ``late`` (no id), ``doc_id`` and ``text_hash``, the
    smallest of its kind.
    """
    shared_dir(documents.sparkSession)
    sketched = sketches(documents).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_hash")
    classes = (
        sketched.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min(row).alias("row"), F.count("*").alias("copies"), F.first("signature").alias("signature"))
        .withColumn("class", F.xxhash64("set_key"))
        .checkpoint()
    )
    near = components(candidate_links(classes.where("signature is not null")))
    members = (
        near.join(classes, near["id"] == classes["class"])
        .select(F.col("component").alias("neighbourhood"), "class", "copies", "signature", F.col("row.doc_id").alias("at_id"), F.col("row.text_hash").alias("at_hash"))
        .checkpoint()
    )
    verified = exact_links(_with_texts(members, documents)).checkpoint()
    joined = components(verified.where("low < class").select("low", F.col("class").alias("high")).distinct())
    parts = joined.join(classes.select("class", "row"), joined["id"] == F.col("class")).select("class", "component", "row").checkpoint()
    heads = parts.groupBy("component").agg(F.min("row").alias("head"))
    links = verified.groupBy("class").agg(F.sum("links").alias("links"))
    named = (
        classes.select("set_key", "class", "row", "copies")
        .join(links, "class", "left")
        .join(parts.select("class", "component").join(heads, "component"), "class", "left")
        .select("set_key", F.coalesce("head", "row").alias("head"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    alone = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_hash")
    return (
        sketched.select("doc_id", "text_hash", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "text_hash", F.coalesce("head", alone).alias("head"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def _with_texts(members: DataFrame, documents: DataFrame) -> DataFrame:
    """The members with their texts; only these texts are moved."""
    wanted = small_side(members.select("at_id", "at_hash").distinct().checkpoint(), row_bytes=50)
    here = lambda: F.col("doc_id").eqNullSafe(F.col("at_id")) & (F.xxhash64("text") == F.col("at_hash"))
    texts = documents.select("doc_id", "text").join(wanted, here(), "left_semi").dropDuplicates(["doc_id", "text"])
    return members.join(texts, here()).drop("at_id", "at_hash", "doc_id")


def groups(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, n_links.

    ``class_id`` is the smallest doc_id of the document's group, ``n_links``
    the number of other documents at least 0.8 similar.
    """
    return grouped(documents).select("doc_id", F.col("head.doc_id").alias("class_id"), "n_links")


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without copies: of each group, the one with the smallest doc_id stays, once."""
    found = grouped(documents).select("doc_id", "text_hash", "head").checkpoint()
    keys = found.select(F.col("doc_id").alias("_near_id"), F.col("text_hash").alias("_near_hash"), (~F.col("head.doc_id").eqNullSafe(F.col("doc_id")) | (F.col("head.text_hash") != F.col("text_hash"))).alias("_near_copy"))
    here = lambda: documents["doc_id"].eqNullSafe(F.col("_near_id")) & (F.xxhash64(documents["text"]) == F.col("_near_hash"))
    copies = small_side(keys.where("_near_copy").distinct().checkpoint(), row_bytes=50)
    repeated = keys.where("not _near_copy").groupBy("_near_id", "_near_hash").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    left = documents.join(copies, here(), "left_anti")
    if repeated.isEmpty():
        return left
    repeated = small_side(repeated, row_bytes=50)
    return left.join(repeated, here(), "left_anti").union(left.join(repeated, here(), "left_semi").dropDuplicates(["doc_id", "text"]))

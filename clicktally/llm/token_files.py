"""Token files: documents as raw token ids in shards, each with an index by document id.

A shard is one file.  It begins with the ids of its documents, each document
closed by id 0, as plain little-endian integers (two bytes where the
vocabulary fits, else four), so a trainer can map that part into memory.  The
index follows:

- ``ends``: where each document ends, counted in ids
- a minimal perfect hash of the document ids: levels of bits, in which an id
  takes its bit if no other id of that level wants the same one; the number
  of bits set before it is its slot
- per slot, a fingerprint (the whole 64-bit id, so that an unknown id is never
  taken for a stored one) and the number of its first document

Shards follow each other in ascending order of document ids.

Defined cases: a null text is empty, and an empty text is its end alone; rows
with the same id stay neighbours, in the order of the table; rows without an
id come first, and only a scan finds them; without rows there are no shards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktally.llm.byte_pairs import byte_symbols
from clicktally.llm.sizes import small_side

#: Text bytes of an average shard; a task holds one or two shards.
SHARD_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
#: Up to this many wanted ids are sent to every task.
WANTED_IDS = 1_000_000
LONG_BLANK = 50_000
#: How byte-level vocabularies cut texts into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TRAILER = np.dtype([("documents", "<u8"), ("keys", "<u8"), ("levels", "<u8"), ("unkeyed", "<u8"), ("width", "<u8")])


def symbols(spec: dict) -> dict[bytes, int]:
    """The id of each run of bytes in a ``tokenizers`` file of a byte-level vocabulary."""
    special = {t["content"] for t in spec["added_tokens"]}
    byte = {symbol: b for b, symbol in enumerate(byte_symbols())}
    return {bytes(map(byte.get, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}


class Encoder:
    """Encodes texts as the ``tokenizers`` library does, several times as fast.

    Texts with very long runs of white space go to that library itself.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.known = tiktoken.Encoding("symbols", pat_str=WORDS, mergeable_ranks=symbols(spec), special_tokens=self.special)
        self.plain = Tokenizer.from_str(vocabulary)
        self.plain.no_truncation()
        self.plain.no_padding()

    def __call__(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and re.search(r"\s{%d}" % LONG_BLANK, text):
            return self.plain.encode(text, add_special_tokens=False).ids
        if any(s in text for s in self.special):
            return self.known.encode(text, allowed_special="all")
        return self.known.encode_ordinary(text)


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str, vocabulary: str) -> Encoder:
    """One encoder per Python worker and vocabulary file, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[path] = Encoder(vocabulary)
    return _ENCODERS[path]


def place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key wants among the ``size`` bits of a level."""
    key = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    key = (key ^ key >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ key >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((key ^ key >> np.uint64(31)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of its keys a slot of its own, below their number; any other key may get any slot or none."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(level.sum() for level in levels)])
        self.ranks = [np.cumsum(level) - 1 for level in levels]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = 2 * len(keys)
            at = place(keys, len(levels), size)
            levels.append(np.bincount(at, minlength=size) == 1)
            keys = keys[~levels[-1][at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot numbers; -1 for keys that no level holds."""
        slots = np.full(len(keys), -1, np.int64)
        for depth, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            open_ = np.flatnonzero(slots < 0)
            at = place(keys[open_], depth, len(level))
            hit = level[at]
            slots[open_[hit]] = self.before[depth] + ranks[at[hit]]
        return slots


def index(doc_ids: list[int | None], sizes: list[int], width: int) -> bytes:
    """The index block of a shard with these documents, in ascending order of ids."""
    unkeyed = sum(i is None for i in doc_ids)
    keys, first = np.unique(np.array(doc_ids[unkeyed:], np.int64), return_index=True)
    found = PerfectHash.of(keys)
    slots = found.slots(keys)
    by_slot = np.empty((2, len(keys)), np.int64)
    by_slot[:, slots] = keys, first + unkeyed
    trailer = np.array([(len(doc_ids), len(keys), len(found.levels), unkeyed, width)], TRAILER)
    bits = b"".join(np.packbits(level).tobytes() for level in found.levels)
    ends, levels = np.cumsum(sizes, dtype=np.int64), np.array([len(level) for level in found.levels], np.int64)
    return b"".join((bits, ends.tobytes(), by_slot.tobytes(), levels.tobytes(), trailer.tobytes()))


class Shard:
    """One shard file in memory."""

    def __init__(self, data: bytes):
        # The trailer's last field is the width; an id 0 of that width follows, as after any line.
        width = 2 if data[-10] == 2 else 4
        end = len(data) - width
        trailer = np.frombuffer(data, TRAILER, 1, end - TRAILER.itemsize)[0]
        documents, keys, levels, self.unkeyed = (int(trailer[name]) for name in ("documents", "keys", "levels", "unkeyed"))
        at = end - TRAILER.itemsize - 8 * levels
        sizes = np.frombuffer(data, "<i8", levels, at)
        at -= 16 * keys
        self.fingerprints, self.first = np.frombuffer(data, "<i8", 2 * keys, at).reshape(2, keys)
        at -= 8 * documents
        self.ends = np.frombuffer(data, "<i8", documents, at)
        at -= int(((sizes + 7) // 8).sum())
        bits = []
        for size in sizes.tolist():
            bits.append(np.unpackbits(np.frombuffer(data, np.uint8, (size + 7) // 8, at), count=size).astype(bool))
            at += (size + 7) // 8
        self.hash = PerfectHash(bits)
        self.ids = np.frombuffer(data, f"<u{width}", int(self.ends[-1]) if documents else 0)
        #: Number of the document after the last one with the same id, by first document.
        self.after = dict(zip(sorted(self.first.tolist()), [*sorted(self.first.tolist())[1:], documents]))

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int]]:
        """(id, document number) of every document with one of these ids, in their order."""
        if not len(self.first):
            return
        slots = self.hash.slots(keys)
        for key, slot in zip(keys.tolist(), slots.tolist()):
            if slot >= 0 and self.fingerprints[slot] == key:
                first = int(self.first[slot])
                for number in range(first, self.after[first]):
                    yield key, number

    def all(self) -> Iterator[tuple[int | None, int]]:
        """(id, document number) of all documents, in their order."""
        yield from ((None, number) for number in range(self.unkeyed))
        yield from self.find(np.sort(self.fingerprints))


def write(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Encodes ``documents`` (doc_id, text) with the ``tokenizers`` file ``vocabulary`` into the new folder ``path``."""
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()  # tasks get the content; the file may be the driver's own
    width = 2 if Tokenizer.from_str(content).get_vocab_size() <= 1 << 16 else 4

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, content)
        doc_ids: list[int | None] = []
        sizes: list[int] = []
        for batch in batches:
            values, held = [], 0
            doc_ids += batch["doc_id"].to_pylist()
            for text in batch["text"]:
                ids = encode(text.as_py() or "")
                values.append(np.array(ids, f"<u{width}").tobytes())
                sizes.append(len(ids) + 1)
                held += len(values[-1])
                if held >= BATCH_BYTES:
                    yield pa.record_batch({"value": pa.array(values, pa.binary())})
                    values, held = [], 0
            yield pa.record_batch({"value": pa.array(values, pa.binary())})
        if doc_ids:
            yield pa.record_batch({"value": pa.array([index(doc_ids, sizes, width)], pa.binary())})

    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
    ordered = rows.repartitionByRange(int(size // SHARD_BYTES) + 1, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    values = ordered.mapInArrow(shard, "value binary").select(F.col("value").cast("string"))
    # The line separator is the end id that closes each document.
    values.write.option("maxRecordsPerFile", 0).text(path, compression="none", lineSep="\0" * width)


def read(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """The documents of all shards under ``path``, or those whose id is among ``wanted`` (doc_id).

    Returns shard (its number), doc_id, at (ids before the document in its
    shard) and ids (with the end id, as little-endian unsigned 32-bit integers).
    """
    keys = None
    if wanted is not None:
        wanted = wanted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
        if wanted.count() > WANTED_IDS:
            return read(spark, path).join(wanted, "doc_id", "left_semi")
        keys = wanted.toArrow()["doc_id"].to_numpy()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, content in zip(batch["shard"].to_pylist(), batch["content"]):
                if not content.as_py():
                    continue
                shard = Shard(content.as_py())
                rows: list[tuple] = []
                held = 0
                for doc_id, document in shard.all() if keys is None else shard.find(keys):
                    start = int(shard.ends[document - 1]) if document else 0
                    ids = shard.ids[start : shard.ends[document]].astype("<u4").tobytes()
                    rows.append((doc_id, start, ids))
                    held += len(ids)
                    if held >= BATCH_BYTES:
                        yield record_batch(number, rows)
                        rows, held = [], 0
                yield record_batch(number, rows)

    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("shard")
    files = spark.read.format("binaryFile").load(path).select(number, "content")
    return files.mapInArrow(documents, "shard long, doc_id long, at long, ids binary")


def record_batch(shard: int, rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, at, ids = zip(*rows) if rows else ((), (), ())
    columns = [pa.array([shard] * len(rows), pa.int64()), pa.array(doc_ids, pa.int64()), pa.array(at, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "at", "ids"])


def with_start(found: DataFrame) -> DataFrame:
    """``found`` (shard, at, n_tokens, and more) with ``start``, the ids of all documents before each one.

    ``found`` must hold all documents and be cheap to read again, such as a checkpoint.
    """
    # One row per shard.
    totals = found.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return found.join(small_side(starts, row_bytes=16), "shard").withColumn("start", F.col("before") + F.col("at")).drop("before")

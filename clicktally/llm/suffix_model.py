"""Scores texts with a probabilistic suffix tree over words.

A text is a sequence of words, ASCII letters in lower case, and one end.
The tree's root predicts a word by its count in the training texts.  A
context of one or two words becomes a state if it was seen ``CONTEXT_COUNT``
times and passes a divergence test: what it gains over its shorter suffix on
the training texts must exceed the cost of its parameters.  A state keeps
discounted probabilities of the words that followed it ``FOLLOWER_COUNT``
times and pass the same test by themselves, and leaves the rest to its suffix,
so every distribution sums to one.  The longest context that is a state
predicts the next word.

Both counts are the same for every amount of text, so the tree grows with
it.  It is a table of terms: a text's score is the sum of the terms of its
words, contexts and followers.  Tasks hold the terms of the most frequent
ones, at most 1 / ``HELD_SHARE`` of each sort.  For all others they send the
keys, packed by range, to the tasks that hold the terms of that range, which
send back sums per text.
Words and phrases are told apart by 64-bit hashes.

Defined cases: a null or empty text is one end; repeated rows are scored
each; without training texts, the counts are zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm.columns import pieces
from clicktally.workspace import fresh_dir

#: The end of a text; no word contains a space.
END = b" "
CONTEXT_COUNT, FOLLOWER_COUNT = 5, 2
HELD_SHARE = 1e-6
DISCOUNT = 0.75
FILTER_BITS = 27
FLUSH_KEYS = 2_000_000
#: Text bytes behind a part of the keys, which one task sums up.
PART_BYTES = 8 << 20
#: Text bytes split into words at a time, beside what a task holds.
ASK_BYTES = 1 << 20


def hashes(words: list[bytes]) -> np.ndarray:
    out = np.empty(len(words), object)
    out[:] = words
    return hash_array(out, categorize=False).view(np.int64)


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Key of a phrase from those of its context and of the phrase without its first word."""
    key = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + shorter.view(np.uint64)
    key = (key ^ key >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    key = (key ^ key >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (key ^ key >> np.uint64(31)).view(np.int64)


class Phrases:
    """Keys of each token of some texts, of the word before it, and of the pairs they form."""

    def __init__(self, texts: pa.Array):
        split = [[*text.lower().split(), END] for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.word = hashes(list(chain.from_iterable(split)))
        self.last = np.roll(self.word, 1)  # a text begins after an end
        self.pair = joined(self.last, self.word)
        self.context = np.roll(self.pair, 1)
        self.inner = np.ones(len(self.word), bool)  # has a context of two words
        self.inner[np.cumsum(self.sizes) - self.sizes] = False


def of_key(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part, of ``parts`` equal ones, that each key falls in."""
    return ((keys.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def summed(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Distinct rows of one or two columns, their counts and keys, in the order of their keys."""
    key = columns[0] if len(columns) == 1 else joined(*columns)
    order = np.argsort(key.view(np.uint64), kind="stable")
    first = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1])) if len(key) else order
    at = order[first]
    return [c[at] for c in columns], np.add.reduceat(n[order], first) if len(first) else n, key[at]


def counted(texts: DataFrame, names: tuple[str, ...], keys: Callable[[Phrases], list[tuple[np.ndarray, ...]]], parts: int, least: tuple[int, int]) -> DataFrame:
    """Counts of what ``keys`` gives for the texts: level, ``names`` (one or two columns), n and key.

    A task sends its sums as arrays, one for each part of the keys, which are
    hashes and so fall in all parts alike; a part's arrays are summed up by
    one task.  ``least`` is the lowest count that is kept at each level.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[tuple[np.ndarray, ...]]] = [[], []]

        def rows() -> Iterator[pa.RecordBatch]:
            for level, new in enumerate(held):
                if new:
                    columns = [np.concatenate(c) for c in zip(*new)]
                    columns, n, key = summed(columns, np.ones(len(columns[0]), np.int32))
                    edges = np.searchsorted(of_key(key, parts), np.arange(parts + 1)).tolist()
                    spans = [(part, slice(a, b)) for part, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                    raw = [b"".join(c[span].tobytes() for c in columns) for _, span in spans]
                    counts = [n[span].astype(np.int32).tobytes() for _, span in spans]
                    found = [[level] * len(spans), [part for part, _ in spans], raw, counts]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, found[:2], (pa.int32(),) * 2), *map(pa.array, found[2:], (pa.binary(),) * 2)], ["level", "part", "raw", "counts"])
                    new.clear()

        size = 0
        for batch in batches:
            for part in pieces(batch["text"], ASK_BYTES):
                for new, found in zip(held, keys(Phrases(part))):
                    new.append(found)
                    size += len(found[0])
                if size >= FLUSH_KEYS:
                    yield from rows()
                    size = 0
        yield from rows()

    def total(key: tuple, sent: pa.Table) -> pa.Table:
        level = key[0].as_py()
        arrays = [np.frombuffer(raw.as_py(), np.int64).reshape(len(names), -1) for raw in sent["raw"]]
        n = np.concatenate([np.frombuffer(c.as_py(), np.int32) for c in sent["counts"]]).astype(np.int64)
        columns, n, code = summed(list(np.concatenate(arrays, axis=1)), n)
        keep = n >= least[level]
        found = {name: c[keep] for name, c in zip((*names, "n"), (*columns, n))}
        return pa.table({"level": pa.array(np.full(keep.sum(), level, np.int32)), **found, "code": code[keep]})

    schema = "level int, " + "".join(f"{name} long, " for name in (*names, "n")) + "code long"
    sent = texts.mapInArrow(sums, "level int, part int, raw binary, counts binary")
    return sent.groupBy("level", "part").applyInArrow(total, schema)


class Filter:
    """Tells most keys that are not in a table, and none that are, in a fixed number of bits."""

    def __init__(self, keys: DataFrame):
        places = keys.selectExpr(f"cast(shiftrightunsigned(key, {64 - FILTER_BITS}) as int) AS place")
        found = places.selectExpr("shiftright(place, 6) AS at", "shiftleft(1L, place & 63) AS bit").groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits = np.zeros(1 << FILTER_BITS - 6, np.int64)
        self.bits[found["at"].to_numpy()] = found["bits"].to_numpy()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = (keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).view(np.int64)
        return (self.bits[place >> 6] >> (place & 63) & 1).astype(bool)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as the query that wrote them ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def learned(followers: DataFrame, seen: DataFrame, total: int, only_kept: bool = False) -> DataFrame:
    """Followers with their log10 probability ``p``, ``kept``, and ``rest`` where their context is a state.

    ``followers`` needs context, key, n, and ``suffix``, the log10
    probability after the shorter context; ``seen`` has the contexts' counts.
    A follower is kept if what it gains over the shorter context exceeds the
    cost of its parameter, and so must all that are kept together.
    """
    cost = float(np.log10(max(total, 10)) / 2)
    own = F.log10((F.col("n") - DISCOUNT) / F.col("seen"))
    seen = seen.select(F.col("key").alias("context"), F.col("n").alias("seen")).where(F.col("seen") >= CONTEXT_COUNT)
    followers = followers.join(seen.hint("shuffle_hash"), "context", "inner" if only_kept else "left").withColumn("own", own)
    followers = followers.withColumn("kept", F.coalesce(F.col("n") * (F.col("own") - F.col("suffix")) > cost, F.lit(False)))
    if only_kept:  # no longer context needs the others
        followers = followers.where("kept")
    sums = followers.where("kept").groupBy("context").agg(
        F.count("*").alias("k"),
        F.sum("n").alias("followed"),
        F.max("seen").alias("all"),
        F.sum(F.col("n") - DISCOUNT).alias("held"),
        F.sum(F.pow(F.lit(10.0), "suffix")).alias("covered"),
        F.sum(F.col("n") * (F.col("own") - F.col("suffix"))).alias("gain"),
    )
    left = lambda share: F.greatest(1 - share, F.lit(1e-9))
    states = sums.withColumn("rest", F.log10(left(F.col("held") / F.col("all")) / left(F.col("covered"))))
    gain = F.col("gain") + (F.col("all") - F.col("followed")) * F.col("rest")
    states = states.where(gain > F.col("k") * cost).select("context", "rest")
    p = F.when(F.col("rest").isNull(), F.col("suffix")).when(F.col("kept"), F.col("own")).otherwise(F.col("suffix") + F.col("rest"))
    return followers.join(states.hint("shuffle_hash"), "context", "left").withColumn("p", p).drop("own")


def terms_of(level: DataFrame) -> DataFrame:
    """Terms of the states, under their inverted keys, and of their followers."""
    level, none = level.where(F.col("kept") & F.col("rest").isNotNull()), F.lit(None).cast("double").alias("count")
    states = level.groupBy("context").agg(F.max("seen").alias("n"), F.max("rest").alias("ratio"))
    return states.select(F.bitwise_not("context").alias("key"), "n", none, "ratio").union(
        level.select("key", "n", none, F.col("p") - F.col("rest") - F.col("suffix"))
    )


#: ``owners`` are places of texts in their block of ``size`` texts, in the smallest type that numbers these.
ASKED = "part int, block long, size int, keys binary, owners binary, doc_ids array<bigint>, sums binary"
ANSWER = pa.schema([("block", pa.int64()), ("owners", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("sums", pa.binary())])
FOUND = "doc_id long, n_tokens long, n_known long, counts double, ratios double"


def _ask(held: pa.Table, termed: Filter, parts: int):
    """Sums of the terms that tasks hold, per text, and the keys of all others that a text may need, by part of the keys."""
    keys, count, ratio = (held[c].to_numpy() for c in ("key", "count", "ratio"))
    known = ~np.isnan(count)
    # One more term, of nothing, for keys that aren't held.
    closed = np.append(keys, 0)
    known, count, ratio = np.append(known, False), np.append(np.where(known, count, 0.0), 0.0), np.append(ratio, 0.0)
    names = [column.split()[0] for column in ASKED.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"], ASK_BYTES):
                block, doc_ids = batch["row"][done].as_py(), batch["doc_id"].slice(done, len(texts))
                done += len(texts)
                text = Phrases(texts)
                of, inner, found = np.repeat(np.arange(len(texts), dtype=np.int32), text.sizes), text.inner, np.zeros((4, len(texts)))
                found[0] = text.sizes
                needed = []
                for key, owner in (
                    (text.word, of),
                    (~text.last, of),
                    (text.pair, of),
                    (~text.context[inner], of[inner]),
                    (joined(text.context, text.pair)[inner], of[inner]),
                ):
                    use = termed(key)
                    needed.append((key[use], owner[use]))
                key, owner = map(np.concatenate, zip(*needed))
                order = np.argsort(key)  # neighbours are found in the same place
                key, owner = key[order], owner[order]
                at = np.searchsorted(keys, key)
                at[closed[at] != key] = len(keys)
                found[1:] = [np.bincount(owner, term[at], len(texts)) for term in (known, count, ratio)]
                key, owner = key[at == len(keys)], owner[at == len(keys)]
                part = of_key(key, parts)
                order = np.argsort(part, kind="stable")
                key, owner, edges = key[order], owner[order].astype(np.min_scalar_type(len(texts))), np.searchsorted(part[order], np.arange(parts + 1)).tolist()
                # The sums of the texts travel with one of the parts.
                with_sums = block % parts
                sent = [
                    (p, block, len(texts), key[a:b].tobytes(), owner[a:b].tobytes(), *((doc_ids.to_pylist(), found.tobytes()) if p == with_sums else (None, None)))
                    for p, (a, b) in enumerate(zip(edges, edges[1:]))
                    if a < b or p == with_sums
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*sent), kinds)], names)

    return run


def _answer(terms: pa.Table, asked: pa.Table) -> pa.Table:
    """Sums of the terms of one part of the keys: a row per block of texts, with those that have any."""
    order = np.argsort(terms["key"].to_numpy())
    keys, count, ratio = (terms[c].to_numpy()[order] for c in ("key", "count", "ratio"))
    found = []
    for i in range(len(asked)):  # one at a time: all of them together are large
        request = asked.slice(i, 1).to_pylist()[0]
        size, key = request["size"], np.frombuffer(request["keys"], np.int64)
        owner = np.frombuffer(request["owners"], np.min_scalar_type(size))
        at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
        hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
        at, owner = at[hit], owner[hit]
        known = ~np.isnan(count[at])
        sums = np.zeros((4, size))
        sums[1:] = [np.bincount(owner, term, size) for term in (known, np.where(known, count[at], 0.0), ratio[at])]
        use = np.bincount(owner, minlength=size) > 0
        if request["sums"] is not None:
            sums, use = sums + np.frombuffer(request["sums"]).reshape(4, -1), np.ones(size, bool)
        if use.any():
            found.append({"block": request["block"], "owners": np.flatnonzero(use).astype(np.int32).tobytes(), "doc_ids": request["doc_ids"], "sums": sums[:, use].tobytes()})
    return pa.Table.from_pylist(found, ANSWER)


def _add(answers: pa.Table) -> pa.Table:
    """The sums over all parts, for each text of a block."""
    answers = answers.to_pylist()
    doc_ids = next(a["doc_ids"] for a in answers if a["doc_ids"] is not None)
    owner = np.concatenate([np.frombuffer(a["owners"], np.int32) for a in answers])
    sums = np.concatenate([np.frombuffer(a["sums"]).reshape(4, -1) for a in answers], axis=1)
    tokens, known, counts, ratios = (np.bincount(owner, column, len(doc_ids)) for column in sums)
    columns = [pa.array(doc_ids, pa.int64()), *map(pa.array, (tokens.astype(np.int64), known.astype(np.int64), counts, ratios))]
    return pa.Table.from_arrays(columns, [c.split()[0] for c in FOUND.split(", ")])


def scores(texts: DataFrame, trains: Column) -> DataFrame:
    """Log10 probabilities of every text under the tree and under the root alone.

    ``texts`` needs ``doc_id`` and ``text``; the model learns from the rows
    where ``trains`` holds.  Returns doc_id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (the root alone), score.
    """
    parts = parts_of(texts)
    with brief_shuffles(texts.sparkSession):
        terms, total, distinct = learn(texts.where(trains).select("text"))
        frequent = F.col("n") >= HELD_SHARE * total
        held = terms.where(frequent).select("key", "count", "ratio").toArrow().sort_by("key")
        others = terms.where(~frequent)
        ask = _ask(held, Filter(terms), parts)

    rows = texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    # The same part of the keys as ``of_key`` gives.
    part = F.shiftright(F.shiftrightunsigned("key", 32) * parts, 32).cast("int")
    by_part = others.select("key", "count", "ratio", part.alias("part")).groupBy("part")
    answers = by_part.cogroup(rows.mapInArrow(ask, ASKED).groupBy("part")).applyInArrow(_answer, "block long, owners binary, doc_ids array<bigint>, sums binary")
    per_row = answers.groupBy("block").applyInArrow(_add, FOUND)
    base = F.col("counts") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return per_row.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("ratios")).alias("score"))


def parts_of(texts: DataFrame) -> int:
    """Parts of the keys of some texts, for about ``PART_BYTES`` of text each."""
    return int((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1


def learn(training: DataFrame) -> tuple[DataFrame, int, int]:
    """The tree's terms (key, n, count, ratio), and the numbers of all and of distinct training tokens."""
    spark = training.sparkSession
    work = fresh_dir(spark, "suffix-tree")
    parts = parts_of(training)
    grams = counted(training, ("key",), lambda t: [(t.word,), (t.pair,)], parts, (1, FOLLOWER_COUNT)).drop("code")
    grams = stored(grams, f"{work}/phrases")
    words = grams.where("level = 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    repeated = Filter(grams.where((F.col("level") == 1) & (F.col("n") >= FOLLOWER_COUNT)))
    contexts = Filter(grams.where((F.col("level") == 1) & (F.col("n") >= CONTEXT_COUNT)))

    def pairs(t: Phrases) -> list[tuple[np.ndarray, ...]]:
        one = repeated(t.pair)
        two = one & t.inner & contexts(t.context)
        return [(t.last[one], t.word[one]), (t.context[two], t.pair[two])]

    followers = counted(training, ("context", "shorter"), pairs, parts, (FOLLOWER_COUNT, FOLLOWER_COUNT)).withColumnRenamed("code", "key")
    followers = stored(followers, f"{work}/followers")

    root = words.select(F.col("key").alias("shorter"), F.log10((F.col("n") + 1) / (total + distinct + 1)).alias("suffix"))
    one = stored(learned(followers.where("level = 0").join(root.hint("shuffle_hash"), "shorter").drop("level", "shorter"), words, total), f"{work}/one")
    suffix = one.select(F.col("key").alias("shorter"), F.col("p").alias("suffix"))
    two = stored(learned(followers.where("level = 1").join(suffix.hint("shuffle_hash"), "shorter").drop("level", "shorter"), grams.where("level = 1"), total, only_kept=True), f"{work}/two")
    counts = words.select("key", "n", F.log10(F.col("n") + 1).alias("count"), F.lit(0.0).alias("ratio"))
    terms = stored(counts.union(terms_of(one)).union(terms_of(two)), fresh_dir(spark, "suffix-terms"))
    path = spark._jvm.org.apache.hadoop.fs.Path(work)  # made above; only the terms are read from here on
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return terms, total, distinct

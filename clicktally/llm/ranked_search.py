"""The best documents for each item of a query set, by weighted term frequency.

Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case.  A document's score is the sum, over the item's terms, of the
term's weight (higher for terms in few documents) times its frequency in the
document, damped for frequent terms and for long documents; see ``weight``,
``length_norm`` and ``damped``.  All but the logarithm is integer arithmetic.

Documents are restricted to terms that some item asks for.  Every block of
documents becomes a frequent-pattern tree: a document's terms, the most
frequent first, are its path, so documents with the same frequent terms share
the beginning of theirs.  Branches end in leaves of up to ``LEAF`` documents.
Every node knows the highest frequency of each term and the smallest length
norm below it; their score bounds that of all documents there.  For each item
a depth-first search follows the best child first and leaves out branches that
cannot reach the item's best documents so far.

Defined cases: null and empty texts have no terms and are never found; an item
without terms finds nothing; repeated rows are found each; equal scores rank by
ascending document id, ids that are null last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktally.llm.columns import pieces
from clicktally.workspace import discard, fresh_dir, shared_dir

#: Items searched in one pass over the documents; more take further passes.
ITEMS_PER_PASS = 1_000
LEAF = 64
#: Frequencies, 8 bytes each, that a tree holds.
BLOCK_CELLS = 8 << 20
#: Stands for a document without an id.
NO_ID = (1 << 63) - 1
#: Every byte that ends a term becomes a space, and A-Z lower case.
TERM_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """A term's weight, from the numbers of all documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(size: int, documents: int, total: int) -> int:
    """10 plus 90 times a document's share of the mean length."""
    return 10 + 90 * size * documents // total


def damped(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """A term's contribution per unit of weight; grows with tf and shrinks with the norm."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * norm)


def restricted(numbers: dict[bytes, int]):
    """Per document: its number of terms, and the numbers and frequencies of those in ``numbers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in pieces(batch["text"]):
                doc_ids = batch["doc_id"].slice(done, len(texts))
                done += len(texts)
                split = [terms(t) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, sizes.sum())
                code = (np.repeat(np.arange(len(split)), sizes) << 32 | found)[found >= 0]
                code, tf = np.unique(code, return_counts=True)
                ends = pa.array(np.searchsorted(code >> 32, np.arange(len(split) + 1)), pa.int32())
                term, tf = pa.array((code & 0xFFFFFFFF).astype(np.int32)), pa.array(tf.astype(np.int32))
                columns = [doc_ids, pa.array(sizes), pa.ListArray.from_arrays(ends, term), pa.ListArray.from_arrays(ends, tf)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "terms", "tfs"])

    return run


class Tree:
    """A frequent-pattern tree over a block of documents.

    ``tf`` has a row per document and a column per term, the most frequent
    terms first; ``norm`` and ``doc_ids`` belong to its rows.
    """

    def __init__(self, tf: np.ndarray, norm: np.ndarray, doc_ids: np.ndarray):
        # Documents in the order of their paths: a node's documents are neighbours.
        paths = np.packbits(tf > 0, axis=1)
        order = np.argsort(paths.view(f"V{paths.shape[1]}").ravel(), kind="stable")
        self.tf, self.norm, self.doc_ids = tf[order], norm[order], doc_ids[order]
        self.spans: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        open_ = [(0, len(tf), 0, -1)]
        while open_:
            start, stop, depth, parent = open_.pop()
            node = len(self.spans)
            self.spans.append((start, stop))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            while stop - start > LEAF and depth < tf.shape[1]:
                # Documents without the next term, then those with it.
                part = start + int(np.searchsorted(self.tf[start:stop, depth] > 0, True))
                depth += 1
                if start < part < stop:
                    open_ += [(start, part, depth, node), (part, stop, depth, node)]
                    break
        self.most = np.empty((len(self.spans), tf.shape[1]), tf.dtype)
        self.least = np.empty(len(self.spans), np.int64)
        for node in range(len(self.spans) - 1, -1, -1):  # children have higher numbers than their parent
            below, (start, stop) = self.children[node], self.spans[node]
            self.most[node] = self.most[below].max(axis=0) if below else self.tf[start:stop].max(axis=0)
            self.least[node] = self.least[below].min() if below else self.norm[start:stop].min()

    def search(self, columns: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``best`` and this tree's documents, each as (score, minus id), for an item with these terms."""
        bounds = (damped(self.most[:, columns], self.least[:, None]) * weights).sum(axis=1)
        open_ = [0]
        while open_:
            node = open_.pop()
            least = best[-1][0] if len(best) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                open_ += sorted(self.children[node], key=bounds.__getitem__)
                continue
            start, stop = self.spans[node]
            scores = (damped(self.tf[start:stop, columns], self.norm[start:stop, None]) * weights).sum(axis=1)
            hits = np.flatnonzero(scores >= least)
            found = zip(scores[hits].tolist(), (-i for i in self.doc_ids[start:stop][hits].tolist()))
            best = sorted([*best, *found], reverse=True)[:k]
        return best


def searched(items: list[np.ndarray], weights: np.ndarray, column: np.ndarray, documents: int, total: int, k: int):
    """The best documents of each task for each item, given by the columns of its terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        step = max(LEAF, BLOCK_CELLS // len(weights))
        for batch in batches:
            for block in (batch.slice(i, step) for i in range(0, len(batch), step)):
                rows = np.repeat(np.arange(len(block)), block["terms"].value_lengths().to_numpy())
                tf = np.zeros((len(block), len(weights)), np.int64)
                tf[rows, column[block["terms"].flatten().to_numpy()]] = block["tfs"].flatten().to_numpy()
                norm = np.array([length_norm(size, documents, total) for size in block["size"].to_pylist()])
                tree = Tree(tf, norm, block["doc_id"].fill_null(NO_ID).to_numpy())
                best = [tree.search(columns, weights[columns], found, k) for columns, found in zip(items, best)]
        rows = [(item, None if -i == NO_ID else -i, score) for item, found in enumerate(best) for score, i in found]
        item, doc_id, score = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return run


def _answers(documents: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """item (place in ``texts``), rank, doc_id, score."""
    spark = documents.sparkSession
    asked = [set(terms((text or "").encode())) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*asked)))}
    path = fresh_dir(spark, "restricted-terms")
    schema = "doc_id long, size long, terms array<int>, tfs array<int>"
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows.mapInArrow(restricted(numbers), schema).where("size > 0").write.parquet(path)
    vectors = spark.read.schema(schema).parquet(path)
    total, length = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # One row per term of the items.
    holding = np.zeros(len(numbers), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    order = np.argsort(-holding, kind="stable")
    column = np.empty(len(order), np.int64)
    column[order] = np.arange(len(order))
    weights = np.array([weight(total, int(n)) for n in holding[order]], np.int64)
    items = [column[[numbers[t] for t in item]] if item else np.empty(0, np.int64) for item in asked]
    found = vectors.where(F.size("terms") > 0).mapInArrow(searched(items, weights, column, total, length, k), "item int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    answers = found.withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
    discard(spark, path)
    return answers


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id, score; only scores above 0.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    kind = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    asked = items.select("item_id", F.col("text").cast("string")).toLocalIterator()
    while block := list(islice(asked, ITEMS_PER_PASS)):
        names = spark.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], f"item int, item_id {kind}")
        answers = _answers(documents, [row["text"] for row in block], k)
        results = results.union(answers.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results

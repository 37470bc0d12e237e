"""Nearest neighbours by largest inner product, over balanced posting lists.

``Lists`` holds a bounded number of centroids, fitted on a bounded sample:
the sample is halved again and again at the median along its widest
direction, so every list gets an equal share.  Centroids are linked to their
nearest others, and a best-first walk over this in-memory graph finds the
lists near a vector.  Vectors near a boundary are stored in several lists;
a query reads its ``LEAST_LISTS`` nearest lists and further ones whose centroid
is at most ``SEARCH_RATIO`` times as far as the nearest.  Every vector is indexed.

Inner products become distances by one more coordinate that gives all stored
vectors the same length.  Candidates are ranked by the inner product of the
original vectors in double precision.

Defined cases: vectors that are null, zero, or hold a null or non-finite
component take no part, nor do those whose dimension is not the most common
one; of equal vectors only the k + 1 with the smallest ids can be among
anyone's k nearest, so only these are stored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.workspace import shared_dir

SAMPLE = 16_384
DEPTH = 8  # 256 lists
LEAST_PER_LIST = 16
LINKS = 16
COPIES = 4
COPY_RATIO = 1.3
SEARCH_RATIO = 1.32
LEAST_LISTS, MOST_LISTS = 24, 80
#: Vectors and queries that meet in one task, about.
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


class Lists:
    """Centroids of the posting lists and the graph that links them."""

    def __init__(self, sample: np.ndarray, depth: int = DEPTH):
        depth = max(0, min(depth, int(np.log2(max(1, len(sample) / LEAST_PER_LIST)))))
        parts = [sample]
        for _ in range(depth):
            parts = [half for part in parts for half in self._halves(part)]
        self.centroids = np.array([part.mean(axis=0) for part in parts])
        for _ in range(3):
            nearest = self._distances(sample).argmin(axis=1)
            sums, counts = np.zeros_like(self.centroids), np.bincount(nearest, minlength=len(parts))
            np.add.at(sums, nearest, sample)
            self.centroids = np.where(counts[:, None] > 0, sums / np.maximum(1, counts)[:, None], self.centroids)
        order = self._distances(self.centroids).argsort(axis=1, kind="stable")[:, 1 : LINKS + 1]
        # Long links keep the graph connected.
        ring = np.stack([np.roll(np.arange(len(parts)), shift) for shift in (1, max(1, len(parts) // 3))], axis=1)
        self.links = np.concatenate([order, ring], axis=1)

    @staticmethod
    def _halves(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = part - part.mean(axis=0)
        direction = centred[np.abs(centred).sum(axis=1).argmax()]
        for _ in range(4):  # towards the direction in which the part is widest
            direction = centred.T @ (centred @ direction)
            direction /= np.linalg.norm(direction) or 1
        order = np.argsort(part @ direction, kind="stable")
        return part[order[: len(order) // 2]], part[order[len(order) // 2 :]]

    def _distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] - 2 * points @ self.centroids.T + (self.centroids**2).sum(axis=1)
        return np.sqrt(np.maximum(squares, 0))

    def near(self, points: np.ndarray, ratio: float, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
        """(point, list) pairs: the ``least`` nearest lists, and up to ``most`` within ``ratio`` of the nearest.

        A best-first walk over the graph: each step follows the links of the
        nearest list not yet followed, until it is farther than all wanted.
        """
        rows, count = np.arange(len(points)), len(self.centroids)
        least, most = min(least, count), min(most, count)
        known = np.full((len(points), count), np.inf)
        known[:, 0] = np.linalg.norm(points - self.centroids[0], axis=1)
        open_ = known.copy()
        while len(rows):
            at = open_[rows].argmin(axis=1)
            next_ = open_[rows, at]
            wanted = np.partition(known[rows], (0, least - 1, most - 1), axis=1)
            reach = np.minimum(wanted[:, most - 1], np.maximum(wanted[:, 0] * ratio, wanted[:, least - 1]))
            go = np.isfinite(next_) & (next_ <= reach)
            rows, at = rows[go], at[go]
            open_[rows, at] = np.inf
            to = self.links[at]
            far = np.linalg.norm(self.centroids[to] - points[rows, None], axis=2)
            new = np.isinf(known[rows[:, None], to])
            known[rows[:, None], to] = far
            open_[rows[:, None], to] = np.where(new, far, open_[rows[:, None], to])
        order = known.argsort(axis=1, kind="stable")[:, :most]
        sorted_ = np.take_along_axis(known, order, axis=1)
        keep = np.isfinite(sorted_) & ((sorted_ <= sorted_[:, :1] * ratio) | (np.arange(most) < least))
        return np.nonzero(keep)[0], order[keep]


def matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equal-length vectors as rows, in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def stored_form(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more coordinate brings every vector to the length of the longest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.concatenate([vectors, rest[:, None]], axis=1)


def query_form(vectors: np.ndarray, longest: float) -> np.ndarray:
    scaled = vectors * (longest / np.linalg.norm(vectors, axis=1))[:, None]
    return np.concatenate([scaled, np.zeros((len(vectors), 1))], axis=1)


def best(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query, the ids and scores of its k best vectors other than itself, ties to smaller ids."""
    out = []
    for at in range(0, len(queries), 256):
        rough = queries[at : at + 256] @ vectors.T
        rough[ids[at : at + 256, None] == vector_ids] = -np.inf
        keep = min(k, len(vectors))
        least = np.partition(rough, len(vectors) - keep, axis=1)[:, len(vectors) - keep]
        for row, low, query in zip(rough, least, queries[at : at + 256]):
            # Rounding differs between places of a product, so near ties are scored again, alike.
            near = np.nonzero((row >= low - 1e-9 * max(1.0, abs(low)) if np.isfinite(low) else row > -np.inf))[0]
            scores = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((vector_ids[near], -scores))[:k]
            out.append((vector_ids[near][order], scores[order]))
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank, vec_id, score.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` chooses the
    rows to search for.  The candidates of a query are all rows but itself.
    """
    shared_dir(vectors.sparkSession)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(usable(F.col("embedding")))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    kinds = rows.groupBy(F.size("embedding").alias("dimension")).agg(F.count("*").alias("n"), F.sqrt(F.max(squared)).alias("longest"))
    kind = kinds.orderBy(F.desc("n"), F.desc("dimension")).first()
    if kind is None:
        return empty
    longest = kind["longest"]
    rows = rows.where(F.size("embedding") == kind["dimension"])
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < min(1.0, SAMPLE / kind["n"]) * (1 << 20)).select("vec_id", "embedding")
    sampled = sample.orderBy("vec_id").toArrow()
    fitted = matrix(sampled["embedding"]) if len(sampled) else np.zeros((1, kind["dimension"]))
    lists = Lists(stored_form(fitted, longest))

    def placed(form, ratio: float, least: int, most: int):
        def run(batches):
            for batch in batches:
                for at in range(0, len(batch), 2048):
                    part = batch.slice(at, 2048)
                    row, to = lists.near(form(matrix(part["embedding"]), longest), ratio, least, most)
                    yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), *part.select(["vec_id", "embedding"]).take(pa.array(row)).columns], ["list", "vec_id", "embedding"])

        return run

    place = "list int, vec_id long, embedding " + rows.schema["embedding"].dataType.simpleString()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    stored = stored.mapInArrow(placed(stored_form, COPY_RATIO, 1, COPIES), place).checkpoint()
    asked = rows.where("asks").select("vec_id", "embedding").mapInArrow(placed(query_form, SEARCH_RATIO, LEAST_LISTS, MOST_LISTS), place).checkpoint()

    # Long lists are cut into blocks of vectors and of queries; each pair of blocks is one group.
    blocks = (
        stored.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vs"))
        .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("qs")), "list")
    )  # at most one row per list
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    stored = stored.join(F.broadcast(blocks), "list").select("list", "vec_id", "embedding", own("vs").alias("vb"), every("qs").alias("qb"))
    asked = asked.join(F.broadcast(blocks), "list").select("list", "vec_id", "embedding", every("vs").alias("vb"), own("qs").alias("qb"))

    def search(queries: pa.Table, found: pa.Table) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        hits = []
        if len(ids) and len(found):
            hits = best(matrix(queries["embedding"]), ids, matrix(found["embedding"]), found["vec_id"].to_numpy(), k)
        pairs = [[{"score": -s, "vec_id": v} for v, s in zip(*hit)] for hit in hits]
        kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
        return pa.table({"query_id": pa.array(ids[: len(hits)], pa.int64()), "hits": pa.array(pairs, kind)})

    keys = ("list", "vb", "qb")
    hits = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, "query_id long, hits array<struct<score: double, vec_id: long>>")
    # A vector found in several lists counts once; scores are negated, so ascending order is nearest first.
    merged = hits.groupBy("query_id").agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("all"))
    once = F.filter("all", lambda hit, i: (i == 0) | (hit["vec_id"] != F.get("all", i - 1)["vec_id"]))
    return merged.select("query_id", F.posexplode(F.slice(once, 1, k)).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.score")).alias("score")
    )

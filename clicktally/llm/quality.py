"""Document quality from text evidence and the record of the site it came from.

A document is fit for training if it is well written and not toxic.  Three
sources of evidence are combined by hierarchical empirical Bayes:

1. A logistic model over the document's distinct words and the shape of its
   text gives its log-odds.  It is fitted on a bounded sample of labelled
   documents.
2. Every host's rate of fit documents is its documents' mean probability,
   shrunk towards the rate of the whole corpus.
3. Every path's rate is shrunk towards its host's in the same way, and takes
   the place of the corpus rate in the document's log-odds.

How strongly small sites are shrunk is estimated from the spread between
sites (method of moments).  A document never counts towards the rate that it
is judged by.

Defined cases: a null text is judged as an empty one; null hosts and paths
are sites like others; without labelled documents of both sorts, the text
gives no evidence and every score is 0.5.  A label repeated for a document
counts once, the worst of them; one that leaves open whether the document is
fit does not count.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.columns import text_column
from clicktally.llm.sizes import small_side
from clicktally.workspace import shared_dir

#: Labelled documents the text model is fitted on (expected number; all if there are fewer).
LABELLED = 16_000
#: Documents of the sample a word must occur in to get a weight.
LEAST_DOCUMENTS = 5
#: Standard errors by which its shares among fit and unfit documents must differ.
LEAST_DIFFERENCE = 4.0
STEPS, RATE = 300, 1.0
MOST_EVIDENCE = 12.0

PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
TO_SPACES = bytes.maketrans(bytes(range(33)) + PUNCTUATION, b" " * (33 + len(PUNCTUATION)))
UPPER, LOWER, SPACES = bytes(range(65, 91)), bytes(range(97, 123)), b" \t\r\n"
ALL_BYTES = bytes(range(256))
EDGES = np.array([0.0, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.55, 0.7, 0.85, 1.0])


def _share(data: bytes, of: bytes) -> float:
    """The share of bytes that are among ``of``."""
    return 1 - len(data.translate(None, of)) / max(1, len(data))


def features(text: str | None) -> set[bytes]:
    """The distinct words in lower case, and the text's shape as words that hold a space.

    The shape: shares of capitals, punctuation and digits, and how few of the
    words are distinct for a text of this length, each in coarse steps.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().translate(TO_SPACES).split()
    found = set(words)
    dense = data.translate(None, SPACES)
    shape = {
        b"capitals": _share(dense, UPPER),
        b"marks": _share(dense, PUNCTUATION),
        b"digits": _share(dense, b"0123456789"),
        b"repeats %d" % min(12, len(words).bit_length()): 1 - len(found) / max(1, len(words)),
    }
    found.update(b"%s %d" % (name, step) for name, step in zip(shape, np.searchsorted(EDGES, list(shape.values())).tolist()))
    return found


def sampled_features(documents: DataFrame, labels: DataFrame, most: int = LABELLED) -> list[tuple[bool, np.ndarray]]:
    """(fit, hashes of its features) for a bounded sample of the labelled documents, drawn by doc_id."""
    fit = (F.col("quality") == 1) & (F.col("toxic") == 0)
    known = labels.select("doc_id", fit.alias("fit")).where("doc_id is not null and fit is not null").groupBy("doc_id").agg(F.min("fit").alias("fit"))
    share = min(1.0, most / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    hashed = text_column(lambda: lambda texts: [[crc32(f) for f in sorted(features(t))] for t in texts], "array<bigint>", pa.list_(pa.int64()))
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most about ``most`` small rows
    rows = texts.select("doc_id", "fit", hashed(F.col("text")).alias("features")).toArrow().to_pandas()
    return [(f, x) for _, f, x in sorted(rows.itertuples(index=False), key=lambda r: (r[0], len(r[2])))]


class Evidence:
    """Logistic model over binary features: log-odds of a fit document beyond the sample's own."""

    def __init__(self, sample: list[tuple[bool, np.ndarray]]):
        fit = np.array([f for f, _ in sample], float)
        self.weights: dict[int, float] = {}
        self.shift, self.rate = 0.0, 0.5
        if not 0 < fit.sum() < len(fit):
            return
        row = np.repeat(np.arange(len(sample)), [len(x) for _, x in sample])
        names, column, counts = np.unique(np.concatenate([x for _, x in sample]), return_inverse=True, return_counts=True)
        with_fit = np.bincount(column, fit[row], len(names))
        share = counts / len(fit)
        apart = with_fit / fit.sum() - (counts - with_fit) / (1 - fit).sum()
        noise = np.sqrt(share * (1 - share) * (1 / fit.sum() + 1 / (1 - fit).sum()))
        often = (counts >= min(LEAST_DOCUMENTS, len(sample) // 4 + 1)) & (np.abs(apart) > LEAST_DIFFERENCE * noise)
        keep = often[column]
        row, column = row[keep], (np.cumsum(often) - 1)[column[keep]]
        weights, shift = np.zeros(int(often.sum())), 0.0
        balance = np.where(fit == 1, 0.5 / fit.sum(), 0.5 / (1 - fit).sum())  # both sorts weigh alike
        size, size_shift = np.full(len(weights), 1e-8), 1e-8
        for _ in range(STEPS):
            odds = np.bincount(row, weights[column], len(fit)) + shift
            error = balance * (1 / (1 + np.exp(-odds)) - fit)
            slope = np.bincount(column, error[row], len(weights))
            size, size_shift = size + slope**2, size_shift + error.sum() ** 2
            weights -= RATE * slope / np.sqrt(size)
            shift -= RATE * error.sum() / np.sqrt(size_shift)
        self.weights = dict(zip(names[often].tolist(), weights.tolist()))
        self.shift, self.rate = float(shift), float(fit.mean())

    def column(self) -> Callable[[Column], Column]:
        """Column function: text -> log-odds of its evidence, within MOST_EVIDENCE either way."""

        def make() -> Callable[[list], list]:
            weight: dict[bytes, float] = {}  # by word; emptied when large

            def of(text: str | None) -> float:
                if len(weight) > 1_000_000:
                    weight.clear()
                total = self.shift
                for f in sorted(features(text)) if self.weights else ():
                    w = weight.get(f)
                    if w is None:
                        w = weight[f] = self.weights.get(crc32(f), 0.0)
                    total += w
                return max(-MOST_EVIDENCE, min(MOST_EVIDENCE, total))

            return lambda texts: [of(t) for t in texts]

        return text_column(make, "double", pa.float64())


def _logit(rate: Column) -> Column:
    inside = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))
    return F.ln(inside / (1 - inside))


def strength(sites: DataFrame, rate: Column, expected: Column) -> float:
    """How many documents the expected rate is worth, from how far sites of size ``n`` are spread around it."""
    noise = expected * (1 - expected)
    s = sites.select("n", (F.col("n") * (rate - expected) ** 2).alias("spread"), noise.alias("noise")).agg(
        F.sum("spread").alias("spread"), F.avg("noise").alias("noise"), F.count("*").alias("sites"), F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("n"))).alias("squares")
    ).first()
    if not s["sites"] or s["sites"] < 2:
        return 1e6
    between = (s["spread"] - (s["sites"] - 1) * s["noise"]) / max(1e-9, s["n"] - s["squares"] / s["n"])
    return float(min(1e6, max(1.0, s["noise"] / between - 1))) if between > 0 else 1e6


def judged(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Every document's quality: doc_id, host, path, evidence, site_rate, score, keep.

    ``documents`` needs ``doc_id`` and ``text``, ``labels`` doc_id, quality
    and toxic (0 or 1).  ``score`` is the posterior probability that the
    document is fit; ``keep`` says whether that is at least a half.
    """
    shared_dir(documents.sparkSession)
    model = Evidence(sampled_features(documents, labels))
    sited = documents.select("doc_id", host.alias("host"), path.alias("path"), model.column()(F.col("text")).alias("evidence"))
    own = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.lit(model.rate)))))
    sited = sited.withColumn("own", own).checkpoint()

    paths = sited.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("own").alias("fit")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("fit").alias("fit")).checkpoint()
    whole = hosts.agg((F.sum("fit") / F.sum("n")).alias("rate")).first()["rate"]
    corpus = F.lit(0.5 if whole is None else whole)
    to_corpus = F.lit(strength(hosts, F.col("fit") / F.col("n"), corpus))
    host_rate = lambda n, fit: (fit + to_corpus * corpus) / (n + to_corpus)

    sites = paths.join(
        hosts.select(F.col("host").alias("of"), F.col("n").alias("host_n"), F.col("fit").alias("host_fit")), F.col("host").eqNullSafe(F.col("of"))
    ).select(F.col("host").alias("at_host"), F.col("path").alias("at_path"), "n", "fit", "host_n", "host_fit").checkpoint()
    to_host = F.lit(strength(sites, F.col("fit") / F.col("n"), host_rate(F.col("host_n"), F.col("host_fit"))))

    at = F.col("host").eqNullSafe(F.col("at_host")) & F.col("path").eqNullSafe(F.col("at_path"))
    others = host_rate(F.col("host_n") - 1, F.col("host_fit") - F.col("own"))
    site_rate = (F.col("fit") - F.col("own") + to_host * others) / (F.col("n") - 1 + to_host)
    score = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.col("site_rate")))))
    return (
        sited.join(small_side(sites, row_bytes=300), at)
        .withColumn("site_rate", site_rate)
        .select("doc_id", "host", "path", "evidence", "site_rate", score.alias("score"), (score >= 0.5).alias("keep"))
    )

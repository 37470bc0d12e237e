"""Language identification with a convolutional network over bytes.

A text is lower-cased and its UTF-8 bytes are cut into windows of fixed
length.  Each byte becomes a small vector; filters of several widths slide
over the window, each keeps its largest response (max pooling), and a
softmax layer turns these into one probability per language.  The text's
probabilities are the mean over all its windows, weighted by their length.

The network is trained in numpy on a bounded sample of labelled texts and
then applied to every text as a Spark column.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.llm.columns import text_column

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
BYTE_SIZE = 8
#: Labelled texts used per language (expected number; all if there are fewer).
TEXTS_PER_LANGUAGE = 800
EPOCHS = 8
BATCH = 64
CALL_WINDOWS = 64
LETTER = regex.compile(r"\p{L}")


def training_windows(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> list:
    """(language, window of text) of a bounded sample: one window per sampled text.

    Texts are sampled by their hash, and so is the window's place in the
    text; the sample's size depends on the number of languages alone.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    sizes = {r["l"]: r["n"] for r in rows.groupBy("l").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return []
    share = F.create_map(*[F.lit(x) for l, n in sizes.items() for x in (l, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("t"), F.lit(1 << 20)) / float(1 << 20)
    start = F.pmod(F.xxhash64("t", F.lit(1)), F.greatest(F.lit(1), F.length("t") - WINDOW)).cast("int") + 1
    sample = rows.where(draw < share[F.col("l")]).select("l", F.substring("t", start, F.lit(WINDOW)).alias("w"))
    return sorted((r["l"], r["w"]) for r in sample.collect() if LETTER.search(r["w"]))


def windows(text: str) -> np.ndarray:
    """The text's lower-cased bytes as rows of WINDOW bytes, the last padded with zeros."""
    data = text.lower().encode("utf-8", "surrogatepass")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


class Network:
    """Byte vectors, one bank of filters per width, max pooling, softmax."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages = languages
        widest, outputs = max(WIDTHS), FILTERS * len(WIDTHS)
        self.mask = np.zeros((widest, BYTE_SIZE, outputs), np.float32)
        for k, width in enumerate(WIDTHS):
            self.mask[:width, :, k * FILTERS : (k + 1) * FILTERS] = 1
        self.mask = self.mask.reshape(-1, outputs)
        self.weights = [
            draw.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32),
            draw.normal(0, 0.2, (widest * BYTE_SIZE, outputs)).astype(np.float32) * self.mask,
            np.zeros(outputs, np.float32),
            draw.normal(0, 0.2, (outputs, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        ]

    def _spans(self, rows: np.ndarray) -> np.ndarray:
        """For every place in a window, the vectors of the bytes the filters see there."""
        vectors = self.weights[0][rows]
        n, places = len(rows), WINDOW - max(WIDTHS) + 1
        step = vectors.strides
        spans = np.lib.stride_tricks.as_strided(vectors, (n, places, max(WIDTHS) * BYTE_SIZE), (step[0], step[1], step[2]))
        return np.ascontiguousarray(spans)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        raw = np.maximum(pooled, 0) @ self.weights[3] + self.weights[4]
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(rows), CALL_WINDOWS):
            responses = self._spans(rows[at : at + CALL_WINDOWS]) @ self.weights[1]
            while (places := responses.shape[1]) > 1:  # halving is faster than one max over the middle axis
                half = (places + 1) // 2
                responses = np.maximum(responses[:, :half], responses[:, places - half :])
            out.append(self._softmax(responses[:, 0] + self.weights[2]))
        return np.concatenate(out) if out else np.zeros((0, len(self.languages)), np.float32)

    def train(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> None:
        """Adam on the cross-entropy of shuffled batches."""
        draw = np.random.default_rng(seed)
        first, second = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                take = order[at : at + BATCH]
                step += 1
                for w, g, m, v in zip(self.weights, self._gradients(rows[take], labels[take]), first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.004 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        vectors, filters, shift, last, _ = self.weights
        spans = self._spans(rows)
        responses = spans @ filters
        best = responses.argmax(axis=1)
        pooled = np.take_along_axis(responses, best[:, None, :], axis=1)[:, 0] + shift
        error = self._softmax(pooled)
        error[np.arange(len(rows)), labels] -= 1
        error /= len(rows)
        active = np.maximum(pooled, 0)
        back = (error @ last.T) * (pooled > 0)
        seen = np.take_along_axis(spans, best[:, :, None], axis=1)  # what each filter's best place saw
        to_filters = np.einsum("nf,nfk->kf", back, seen) * self.mask
        to_vectors = np.zeros_like(vectors)
        parts = (back[:, :, None] * filters.T[None]).reshape(*best.shape, max(WIDTHS), BYTE_SIZE)
        places = best[:, :, None] + np.arange(max(WIDTHS))
        np.add.at(to_vectors, rows[np.arange(len(rows))[:, None, None], places], parts)
        return [to_vectors, to_filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def train(samples: list) -> Network:
    """A network trained on (language, text) pairs; without pairs it knows no language."""
    languages = sorted({lang for lang, _ in samples})
    network = Network(languages)
    if len(languages) > 1:
        parts = [windows(text) for _, text in samples]
        labels = np.repeat([languages.index(lang) for lang, _ in samples], [len(p) for p in parts])
        network.train(np.concatenate(parts), labels)
    return network


def predict(network: Network, texts: list) -> list[dict]:
    """Language and mean probability of each text."""
    out = [{"lang": UNDETERMINED, "score": 0.0} for _ in texts]
    known = [i for i, text in enumerate(texts) if text and LETTER.search(text)] if network.languages else []
    if not known:
        return out
    parts = [windows(texts[i]) for i in known]
    rows = np.concatenate(parts)
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    weight = (rows != 0).sum(axis=1, keepdims=True) + 1e-3
    total = np.add.reduceat(network.probabilities(rows) * weight, starts) / np.add.reduceat(weight, starts)
    for i, row in zip(known, total):
        out[i] = {"lang": network.languages[int(row.argmax())], "score": float(min(1.0, row.max()))}
    return out


def detected(network: Network) -> Callable[[Column], Column]:
    """Column function: text -> struct(lang string, score double).

    ``lang`` is ``und`` with score 0 for a null text, a text without a
    letter, and wherever no language was learned.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
    return text_column(lambda: lambda texts: predict(network, texts), "struct<lang: string, score: double>", kind)

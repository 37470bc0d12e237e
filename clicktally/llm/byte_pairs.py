"""Byte-pair encoding with a public tokenizer's vocabulary, and decoding.

Each word is held as two contiguous arrays: its parts (the symbols between
the remaining boundaries) and the merge rank of every adjacent pair.  The
encoder scans for the smallest rank, deletes that boundary and refreshes the
two neighbouring ranks, until no pair can merge.  Scanning is quadratic in
the word's length, so words above ``SHORT`` symbols take their minimum from
a heap instead; both give the same parts.

The vocabulary file is the JSON of the ``tokenizers`` library for a
byte-level BPE with word ends, lower-casing and canonical composition.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable

import pyarrow as pa
import regex
from pyspark.sql import Column

from clicktally.llm.columns import text_column

SHORT = 64
#: Encoded words a Python worker keeps; the memory is emptied when full.
KEPT_WORDS = 250_000
NO_RANK = 1 << 30


def read_vocabulary(path: str) -> dict:
    """The parsed vocabulary file; a few MB, shipped to every task."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    return {
        "vocab": spec["model"]["vocab"],
        "merges": merges,
        "word_end": spec["model"]["end_of_word_suffix"] or "",
        "split": split,
        "special": {t["content"]: t["id"] for t in spec["added_tokens"]},
    }


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class Encoder:
    """Encodes and decodes texts; keeps the words it has met."""

    def __init__(self, vocabulary: dict):
        vocab = vocabulary["vocab"]
        end = vocabulary["word_end"]
        self.special = vocabulary["special"]
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(vocabulary["split"]).findall
        self.inner = [vocab[s] for s in byte_symbols()]
        self.last = [vocab[s + end] for s in byte_symbols()]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (left, right) in enumerate(vocabulary["merges"]):
            self.ranks[vocab[left] << 20 | vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.tokens = {i: s for s, i in vocab.items()} | {i: s for s, i in self.special.items()}
        self.known = _Words(self)

    def word(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return self._scan(parts) if len(parts) <= SHORT else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank = self.ranks.get
        ranks = [rank(a << 20 | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            at = ranks.index(least)
            parts[at] = self.merged[least]
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] << 20 | parts[at], NO_RANK)
            if at < len(ranks):
                ranks[at] = rank(parts[at] << 20 | parts[at + 1], NO_RANK)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        rank, size = self.ranks.get, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, i) for i in range(size - 1) if (r := rank(parts[i] << 20 | parts[i + 1], NO_RANK)) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            least, at = heapq.heappop(heap)
            right = after[at]
            if parts[at] < 0 or right >= size or rank(parts[at] << 20 | parts[right]) != least:
                continue  # one of the two parts has changed since
            parts[at], parts[right], after[at] = self.merged[least], -1, after[right]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    new = rank(parts[left] << 20 | parts[after[left]], NO_RANK)
                    if new < NO_RANK:
                        heapq.heappush(heap, (new, left))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        chunks = self.special_pattern.split(text) if self.special_pattern and "<" in text else [text]
        out = []
        for chunk in chunks:
            if chunk in self.special:
                out.append(self.special[chunk].to_bytes(4, "little"))
            elif chunk:
                # Capital sigma lower-cases on its own, not by its place in the word.
                plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
                out.extend(map(self.known.__getitem__, self.words(plain)))
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' texts, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class _Words(dict):
    """Encoded words, filled on demand and emptied when full."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = self[word] = b"".join(i.to_bytes(4, "little") for i in self.encoder.word(word))
        return ids


_ENCODERS: dict[str, Encoder] = {}


def _encoder(key: str, vocabulary: dict) -> Encoder:
    """One encoder per Python worker and vocabulary, kept from task to task."""
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def encoded(path: str) -> Callable[[Column], Column]:
    """Column function: text -> struct(ids binary, decoded string).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    the layout of token files; ``decoded`` is the text read back from them.
    A null or empty text has no tokens and decodes to an empty text.
    ``path`` is read where the query is built; tasks get its contents.
    """
    vocabulary = read_vocabulary(path)
    kind = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])

    def make() -> Callable[[list], list]:
        encoder = _encoder(path, vocabulary)

        def each(texts: list) -> list:
            ids = [encoder.encode(text) if text else b"" for text in texts]
            return [{"ids": i, "decoded": encoder.decode(i)} for i in ids]

        return each

    return text_column(make, "struct<ids: binary, decoded: string>", kind)

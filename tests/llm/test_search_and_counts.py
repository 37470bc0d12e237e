"""Ranked search, phrase collocations and token files against plain Python versions, on small and odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from clicktally.llm import collocations, ranked_search, token_files

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
#: Extra columns that share names with columns the operators use inside.
CLASHING = ("size", "terms", "item", "score", "part", "n", "row", "ids", "shard")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema).selectExpr("*", *(f"1 AS {name}" for name in CLASHING))


@pytest.fixture(scope="module")
def corpus() -> list:
    """Texts of few frequent and many rare words, with odd and repeated rows, made up for the test."""
    draw = random.Random(11)
    word = lambda: draw.choice(("the", "of", "É", "İ", "new york", "x")) if draw.random() < 0.6 else "w%d" % int(400 * draw.random() ** 3)
    texts = ["".join(word() + draw.choice((" ", " ", " ", "\t", ". ", "-", "\n")) for _ in range(draw.randrange(120))) for _ in range(500)]
    texts += [None, "", "  ", "... ,", "New York " * 3000, *texts[:40], *["same text"] * 30]
    return [(i, text, draw.choice(("en", "de", None, "und"))) for i, text in enumerate(texts)]


def test_ranked_search_equals_brute_force(spark, corpus):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    items = [(i, corpus[7 * i][1]) for i in range(40)] + [(40, None), (41, "unheard"), (42, "The THE new"), (42, "same")]
    documents = [(i, Counter(terms.findall(lower(text or "")))) for i, text, _ in corpus]
    documents = [(i, own, sum(own.values())) for i, own in documents if own]
    n, total, df = len(documents), sum(s for *_, s in documents), Counter(t for _, own, _ in documents for t in own)
    expected = Counter()
    for item, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in terms.findall(lower(text or ""))}
        scores = []
        for i, own, size in documents:
            norm = 100 - 90 + 90 * size * n // total
            scores.append((-sum(w * (10**9 * own[t] // (1000 * own[t] + 8 * norm)) for t, w in weights.items() if t in own), i))
        expected.update((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1) if score < 0)
    found = ranked_search.best_documents(frame(spark, corpus, "doc_id long, text string, lang string"), frame(spark, items, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == expected
    assert ranked_search.best_documents(spark.createDataFrame(corpus, "doc_id long, text string, lang string").limit(0), found.selectExpr("item_id", "'x' text")).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"RANGE_BYTES": 9_000, "HELD_WORDS": 3_000, "STEP": 700}, {"RANGE_BYTES": 9_000, "MOST_BORDERS": 3}])
def test_collocations_equal_brute_force(spark, corpus, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(collocations, name, value)
    counts = defaultdict(Counter)
    for _, text, lang in corpus:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    expected = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        covered = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= found[q]}
        scores = []
        for p in found.keys() - covered:
            score, k = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scores.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        expected |= {(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(scores)[:50], 1)}
    documents = frame(spark, corpus, "doc_id long, text string, lang string")
    rows = collocations.collocations(documents, most=50).collect()
    assert set(map(tuple, rows)) == expected and len(rows) == len(expected) > 50
    if not sizes:
        assert collocations.collocations(documents.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no tokenizer file")
def test_token_files_hold_what_the_tokenizers_library_gives(spark, corpus, scratch, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SHARD_BYTES", 20_000)
    known = Tokenizer.from_file(VOCABULARY)
    odd = [(None, "no id"), (None, None), (-5, "<|endoftext|> é日本 ! 'll"), (7, "again"), (1 << 62, " " * 60_000 + "x")]
    rows = [(i, text) for i, text, _ in corpus] + odd
    coded = [(i, np.array([*known.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, text in rows]
    documents = frame(spark, rows, "doc_id long, text string")
    token_files.write(documents, scratch, VOCABULARY)
    read = token_files.read(spark, scratch)
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in read.collect()) == Counter(coded)
    found = read.selectExpr("shard", "doc_id", "at", "octet_length(ids) div 4 n_tokens", "crc32(ids) crc").checkpoint()
    assert found.select("shard").distinct().count() > 3
    placed = token_files.with_start(found).orderBy("start").collect()
    assert [r["doc_id"] for r in placed] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    start = 0
    for r in placed:
        assert r["start"] == start and (r["doc_id"], r["crc"]) in {(i, zlib.crc32(ids)) for i, ids in coded}
        start += r["n_tokens"]
    wanted = spark.createDataFrame([(7,), (7,), (None,), (12345678,), (1 << 62,)], "doc_id long")
    for limit in (10, 1):  # by the index alone, and by a join
        monkeypatch.setattr(token_files, "WANTED_IDS", limit)
        assert sorted(r["doc_id"] for r in token_files.read(spark, scratch, wanted).collect()) == [7, 7, 1 << 62]


def test_every_key_has_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 63), 1 << 62, 30_000))
    found = token_files.PerfectHash.of(keys)
    assert sorted(found.slots(keys).tolist()) == list(range(len(keys)))

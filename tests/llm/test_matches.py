"""Joins between texts and between vectors against brute force, on small and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import contamination, near_duplicates, vector_search
from clicktally.llm.components import components

#: Extra columns that share names with columns the operators use inside.
CLASHING = ("hash", "class", "size", "row", "list", "n", "low", "score", "head")


def shingles(text: str | None) -> set:
    words = (text or "").lower().replace(".", " ").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def varied(draw: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = "w%d" % draw.randrange(10**6)
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list:
    """Groups of copies with few to many changes, and odd rows."""
    draw = random.Random(5)
    rows: list = []
    for _ in range(25):
        base = ["w%d" % draw.randrange(10**6) for _ in range(draw.choice((8, 60, 300)))]
        rows += [varied(draw, base, draw.randrange(4)) for _ in range(draw.randrange(1, 9))]
    rows += [None, None, "", "...", "too short", "Too short.", rows[0].upper(), "one " * 5000]
    return list(enumerate(rows))


def test_near_duplicates_equal_brute_force(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = {i: {j for j in sets if j != i and sets[i] and sets[j] and near(sets[i], sets[j])} for i in sets}
    group = {i: i for i in sets}
    for _ in sets:
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in sets}
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", *(f"1 AS {name}" for name in CLASHING))
    found = {r["doc_id"]: r for r in near_duplicates.groups(documents).collect()}
    assert len(found) == len(texts)
    for i, _ in texts:
        if sets[i]:
            assert (found[i]["class_id"], found[i]["n_links"]) == (group[i], len(links[i]))
    short = [i for i, t in texts if t and t.lower().startswith("too short")]
    assert {found[i]["class_id"] for i in short} == {short[0]}
    kept = near_duplicates.one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["class_id"] for r in found.values()}


def test_repeated_rows_and_ids(spark):
    text, other = "a b c d e f g", "q r s t u v w"  # made up for the test
    rows = [(1, text), (1, text), (1, other), (None, text), (None, None), (2, other), (3, None)]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, text), (1, other), (None, None), (3, None)]))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.groups(none).count() == near_duplicates.one_of_each(none).count() == 0
    assert contamination.leaked_documents(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (50, 101)], "low long, high long")
    found = dict(map(tuple, components(links).collect()))
    assert found == {i: 0 for i in range(41)} | {50: 50, 100: 50, 101: 50}


def test_leaks_equal_brute_force(spark):
    draw = random.Random(8)
    word = lambda: "w%d" % draw.randrange(3000)
    items = [(i, " ".join(word() for _ in range(draw.randrange(3, 60)))) for i in range(40)] + [(40, None), (41, "")]
    filler = lambda: [word() for _ in range(draw.randrange(0, 400))]
    rows = [" ".join([*filler(), varied(draw, items[draw.randrange(40)][1].split(), draw.randrange(3)), *filler()]) for _ in range(120)]
    rows = list(enumerate([*rows, rows[0], None, ""]))
    expected = {
        (d, i) for d, text in rows for i, item in items if (own := shingles(item)) and len(own & shingles(text)) >= 0.8 * len(own)
    }
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", *(f"1 AS {name}" for name in CLASHING))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.leaked_documents(documents, benchmark).collect()} == expected
    kept = contamination.without_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _ in rows} - {d for d, _ in expected}


def test_nearest_vectors_reach_most_of_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, (3000, 1))
    vectors[1500:1600] = vectors[1500]  # ties
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", *(f"1 AS {name}" for name in CLASHING))
    found: dict = {}
    for r in vector_search.nearest(frame, F.col("vec_id") % 20 == 0, k=20).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, got in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert [v for _, v, _ in got] == sorted((v for _, v, _ in got), key=lambda v: (-scores[v], v))
        hits += len(set(best.tolist()) & {v for _, v, _ in got})
    assert hits >= 0.9 * 20 * len(found)
    assert vector_search.nearest(frame.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest(frame.where("vec_id < 3"), F.lit(True)).count() == 6

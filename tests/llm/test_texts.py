"""Text operators against plain Python versions, on small and odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktally.llm import byte_pairs, language, personal_data, quality, suffix_model

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", " ", "a", "Ünïcode ΑΣ İstanbul", "é é", "x" * 3000, "ab " * 2000, "1234 don't <|endoftext|> <b> 5", "日本語 \U0001f600\n\ttab"]


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no tokenizer file")
def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(VOCABULARY)
    known.no_truncation()
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "i int, text string")
    for row in rows.select("text", byte_pairs.encoded(VOCABULARY)(F.col("text")).alias("c")).collect():
        ids = known.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["c"]["ids"], "<u4").tolist() == ids
        assert row["c"]["decoded"] == known.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(  # personal data made up for the test
    ("text", "expected"),
    [
        (None, ""),
        ("mail a.b@c-d.org, now", "email:5:16"),
        ("x@y x@y.z@w.v", "email:4:9"),
        ("1.2.3.4 1.2.3.256 01.002.3.4.5", "ip:0:7,ip:18:28"),
        ("card 4111 1111 1111 1111.", "card:5:24"),
        ("card 4111 1111 1111 1112.", ""),
        ("call +44 (20) 7946-0958 or +12", "phone:5:23"),
        ("account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "iban:8:35"),
        ("DE89 3704 0044 0532 0130 00 BIC COBADEFF", "iban:0:27"),
        ("DE89 3704 0044 0532 0130 00 500 EUR", "iban:0:27"),
        ("DE89 3704 0044 0532 0130 00 GB82 WEST 1234 5698 7654 32", "iban:0:27,iban:28:55"),
        ("code 123-45-6789", ""),
        ("her ssn is 123-45-6789", "national_id:11:22"),
    ],
)
def test_personal_data_spans(text, expected):
    assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in personal_data.find(text)) == expected


def test_masking_replaces_each_span(spark):
    rows = spark.createDataFrame([("to a@b.cd and 1.2.3.4",), (None,)], "text string")
    assert [r[0] for r in rows.select(personal_data.masked(F.col("text"))).collect()] == ["to <email> and <ip>", None]


def test_suffix_model_counts_and_learns(spark):
    draw = random.Random(3)
    texts = [" ".join(w for _ in range(draw.randint(1, 40)) for w in draw.choice((["New", "york"], ["big", "city"], ["odd%d" % draw.randint(0, 99)]))) for _ in range(300)]
    rows = list(enumerate([*texts, None, "", "never seen", "never seen"]))
    scored = suffix_model.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2).collect()
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 7 != 2 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    assert len(scored) == len(rows)
    for r in scored:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
    held_out = [r for r in scored if r["doc_id"] % 7 == 2]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)  # "york" follows "new"


def test_suffix_model_learns_rare_phrases_of_a_large_corpus(spark):
    draw = random.Random(5)
    filler = [" ".join("w%d" % draw.randint(0, 50_000) for _ in range(20_000)) for _ in range(10)]
    rows = list(enumerate(["silver otter", *["silver otter"] * 8, *filler]))
    scored = suffix_model.scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 0).where("doc_id = 0").first()
    assert scored["score"] > scored["base_score"] + 2  # "otter" follows "silver", 8 times in 200,000 words


def test_suffix_model_scores_alike_in_any_number_of_parts(spark, monkeypatch):
    draw = random.Random(6)
    texts = [" ".join("w%d" % int(200 * draw.random() ** 2) for _ in range(draw.randrange(200))) for _ in range(400)]
    rows = spark.createDataFrame([*enumerate(texts), (None, "w1 w2"), (7, None)], "doc_id long, text string").repartition(3)
    found = []
    for share, size in ((1e-6, 32 << 20), (1e-2, 20_000)):
        monkeypatch.setattr(suffix_model, "HELD_SHARE", share)  # the second time, most terms are asked for
        monkeypatch.setattr(suffix_model, "PART_BYTES", size)
        monkeypatch.setattr(suffix_model, "ASK_BYTES", size)
        scored = suffix_model.scores(rows, F.lit(True)).collect()
        found.append(sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in scored))
    assert found[0] == found[1] and len(found[0]) == len(texts) + 2


def test_suffix_model_without_rows(spark):
    assert suffix_model.scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_language_of_held_out_texts(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("lang is not null and length(text) > 40")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    detect = language.detected(language.train(language.training_windows(documents.where(~held_out))))
    found = documents.where(held_out).select("lang", detect(F.col("text"))["lang"].alias("found"))
    right = found.select(F.avg((F.col("lang") == F.col("found")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat sat", "en"), ("die katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    detect = language.detected(language.train(language.training_windows(labelled)))
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("the " * 9000,)], "text string").select(detect(F.col("text")).alias("d")).collect()
    assert [r["d"]["lang"] for r in odd][:3] == ["und"] * 3 and odd[3]["d"]["lang"] in ("en", "de")
    none = language.detected(language.train(language.training_windows(labelled.limit(0))))
    assert labelled.select(none(F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    documents, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = quality.judged(documents, labels.where("doc_id % 3 <> 0"), F.col("source"), F.col("lang"))
    fit = (F.col("quality") == 1) & (F.col("toxic") == 0)
    seen = judged.join(labels.where("doc_id % 3 = 0"), "doc_id").groupBy(fit.alias("fit")).agg(F.avg(F.col("keep").cast("double")))
    kept = dict(map(tuple, seen.collect()))
    assert kept[True] > 0.97 and kept[False] < 0.1


def test_sparse_sites_lean_on_the_corpus(spark):
    good, bad = "plain words in a calm order", "buy buy now $$$ now"
    rows = [(i, good if i % 2 else bad, "small" if i < 2 else "large", None) for i in range(60)] + [(60, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = documents.where("doc_id < 40").selectExpr("doc_id", "int(doc_id % 2) quality", "0 toxic")
    judged = {r["doc_id"]: r for r in quality.judged(documents, labels, F.col("host"), F.col("path")).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i]["keep"] == bool(i % 2) for i in range(60))
    assert 0.3 < judged[0]["site_rate"] < 0.7  # its site has one other document, a good one
    assert {r["score"] for r in quality.judged(documents, labels.limit(0), F.col("host"), F.col("path")).collect()} == {0.5}
    assert quality.judged(documents.limit(0), labels, F.col("host"), F.col("path")).count() == 0

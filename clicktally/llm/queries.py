"""The text and vector jobs over a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import byte_pairs, collocations, contamination, language, near_duplicates, personal_data, quality, ranked_search, suffix_model, token_files, vector_search
from clicktally.workspace import fresh_dir

VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, the same on every run: the checksum of its id modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(folds))


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by largest inner product."""
    return vector_search.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return contamination.leaked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is fit for training; a source's languages are its paths."""
    documents = table(spark, data_dir, "documents")
    return quality.judged(documents, table(spark, data_dir, "labels"), host=F.col("source"), path=F.col("lang"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest for audits."""
    found = table(spark, data_dir, "documents").select("doc_id", personal_data.spans(F.col("text")).alias("found"))
    base = ("email", "ip", "card", "phone")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(personal_data.listed(F.col("found"), base), 256).alias("base_sha256"),
        personal_data.listed(F.col("found")).alias("spans"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a model of the six sevenths of documents that it learns from."""
    documents = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = suffix_model.scores(documents, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted from its text by a network that never saw a quarter of them."""
    documents = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    detect = language.detected(language.train(language.training_windows(documents.where(~held_out))))
    found = documents.select("doc_id", detect(F.col("text")).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of the tokens and of the text they decode to."""
    encode = byte_pairs.encoded(vocabulary_path())
    coded = table(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies and its number of links within it."""
    return near_duplicates.groups(table(spark, data_dir, "documents"))


def benchmark_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted terms."""
    return ranked_search.best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files; where each document lies in them, with a checksum of its ids as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write(table(spark, data_dir, "documents"), path, vocabulary_path(BYTE_VOCABULARY))
    size = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    found = token_files.read(spark, path).select("shard", "doc_id", "at", size, F.crc32("ids").alias("ids_crc32"))
    return token_files.with_start(found.checkpoint()).select("doc_id", "start", "n_tokens", "ids_crc32")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(table(spark, data_dir, "documents"))

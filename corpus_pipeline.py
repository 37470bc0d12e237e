"""Turns raw documents into training tokens, stage by stage.

Every stage reads what its predecessor wrote, and works on all of it:

1. ``language`` drops texts without a letter, which are in no language, and fills in missing languages;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``benchmark`` drops documents that hold a benchmark item;
4. ``personal_data`` replaces personal data by placeholders;
5. ``tokens`` encodes the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktally.llm import byte_pairs, contamination, language, near_duplicates, personal_data
from clicktally.llm.queries import table, vocabulary_path
from clicktally.workspace import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text has letters; a null ``lang`` becomes the likeliest of those that ``lang`` names."""
    detect = language.detected(language.train(language.training_windows(docs)))
    found = docs.withColumn("_found", detect(F.col("text"))).where(F.col("_found.lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return contamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with placeholders for personal data and their length brought up to date."""
    masked = docs.withColumn("text", personal_data.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training rows: doc_id, lang, source, n_tokens, ids (little-endian unsigned 32-bit integers)."""
    coded = docs.select("doc_id", "lang", "source", byte_pairs.encoded(vocabulary_path())(F.col("text")).alias("coded"))
    return coded.select("doc_id", "lang", "source", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; what each stage keeps is written under the shared folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turns a table of raw documents into the rows to train a language model on.

Each stage writes its rows to the shared folder and the next one reads them there, so a lost
executor never makes an earlier stage run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import benchmarks, languages, mixing, personal_data, similarity_join
from tallyspark.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those whose language stays unclear."""
    return languages.keep_identified(docs, languages.learn(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return similarity_join.without_near_copies(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold ten words in a row of a benchmark item."""
    return benchmarks.without_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def no_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data and credentials by surrogates."""
    return personal_data.with_surrogates(docs, personal_data.configured_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats small sources up to four times and gives the order to train in."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmarks", no_benchmark_text),
    ("personal data", no_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder; each stage's rows are written to the
    shared folder and read again by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs

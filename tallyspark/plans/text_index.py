"""A stored search index over text lines: for each word, the documents and lines that hold it.

The index is a Parquet table sorted by word and document, cut into files of similar size. A small
directory beside it names each file's first and last word, so that a lookup opens only the files
that can hold the word. A word that most documents have spreads over several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.text import word_column


def postings(lines: DataFrame) -> DataFrame:
    """(word, doc_id, n, lines): how often a document has a word, and the numbers of the lines
    that hold it, ascending. Words are cleaned of special characters and lower-cased."""
    found = lines.select(F.explode(word_column("text")).alias("word"), "doc_id", "line_no")
    return found.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines"))


def write_index(lines: DataFrame, output: str, files: int | None = None) -> DataFrame:
    """Writes the index of the lines to ``<output>/postings`` and its directory to
    ``<output>/files``; ``output`` must not exist. Returns the index. Without ``files``, Spark
    chooses the number of files by the size of the data."""
    spark = lines.sparkSession
    order = [F.col("word"), F.col("doc_id")]
    ranges = postings(lines).checkpoint()  # finding the ranges reads it once more
    ranges = ranges.repartitionByRange(files, *order) if files else ranges.repartitionByRange(*order)
    ranges.sortWithinPartitions(*order).write.parquet(f"{output}/postings")
    index = spark.read.parquet(f"{output}/postings")
    held = index.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min("word").alias("first_word"), F.max("word").alias("last_word"))
    held.coalesce(1).write.parquet(f"{output}/files")
    return index


def look_up(spark: SparkSession, output: str, word: str) -> DataFrame:
    """The word's rows of the index, from the files that can hold it."""
    index = spark.read.parquet(f"{output}/postings")
    held = spark.read.parquet(f"{output}/files").where(F.lit(word).between(F.col("first_word"), F.col("last_word")))
    files = [r.file for r in held.select("file").collect()]
    found = spark.read.schema(index.schema).parquet(*files) if files else index.limit(0)
    return found.where(F.col("word") == word)

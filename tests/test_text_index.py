"""The stored search index: lookups read only files that can hold the word."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyspark.plans import text_index
from tallyspark.sources.tables import read_table


def test_lookup_reads_few_files(spark, sf0001, tmp_path):
    lines = read_table(spark, sf0001, "text_lines")
    common = lines.select("doc_id").distinct().select("doc_id", F.lit(0).alias("line_no"), F.lit("Everywhere everywhere").alias("text"))
    lines = lines.select("doc_id", "line_no", "text").union(common).union(common.withColumn("doc_id", F.col("doc_id") + 100_000))
    index, output = text_index.write_index(lines, str(tmp_path / "index"), files=40), str(tmp_path / "index")
    every = len(index.inputFiles())
    assert every > 20
    words = [r.word for r in index.select("word").distinct().orderBy(F.hash("word")).limit(5).collect()]
    for word in words:
        found = text_index.look_up(spark, output, word)
        assert len(found.inputFiles()) < every / 4
        assert sorted(found.collect()) == sorted(index.where(F.col("word") == word).collect()) != []
    assert text_index.look_up(spark, output, "~").count() == 0
    # A word of all documents is no single file's load.
    found = text_index.look_up(spark, output, "everywhere")
    assert found.count() == common.count() * 2
    assert {(r.n, tuple(r.lines)) for r in found.collect()} == {(2, (0,))}


def test_frequent_word_spreads_over_files(spark, tmp_path):
    lines = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("line_no"), F.lit("word").alias("text"))
    text_index.write_index(lines, str(tmp_path / "index"), files=5)
    assert len(text_index.look_up(spark, str(tmp_path / "index"), "word").inputFiles()) == 5

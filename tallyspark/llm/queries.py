"""The operators applied to whole tables of a folder, each with its production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import benchmarks, centroids, languages, licences, mixing, packing, personal_data, quality, similarity_join, suffix_dedup, toxicity, whitening, window_dedup


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_windows_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 13-word sequences that an earlier document has: doc_id,
    n_words, n_removed and the SHA-256 of the kept text."""
    kept = window_dedup.remove_repeated_windows(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier document has: doc_id,
    n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    kept = suffix_dedup.remove_repeated_strings(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def licences_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known licence that a document consists of or carries, as a notice or in full."""
    return licences.find_licences(table(spark, tables_dir, "documents"), licences.known_texts(spark))


def surrogates_for_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and credentials."""
    return personal_data.replace_personal_data(table(spark, tables_dir, "documents"), personal_data.configured_key(spark))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which to train on the documents, with small sources repeated up to four
    times."""
    drawn = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return drawn.select("doc_id", "source", "n_words", "epoch", "slot", "place")


def quality_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether it is kept."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents"))
    return judged.drop("lang", "source")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def languages_identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    model = languages.learn(docs.where(~_held_out()))
    return languages.identify_languages(docs, model).withColumn("held_out", _held_out())


def toxicity_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.learn(docs, labels.where(~_held_out())))
    return scored.withColumns({"held_out": _held_out(), "predicted": (F.col("score") >= 0.5).cast("int")})


def benchmark_text_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of every document that also stand in a benchmark item, ten in a row: doc_id,
    n_words, n_hit, n_items, the SHA-256 of the items' ids, and contaminated."""
    found = benchmarks.find_benchmark_text(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near copies: doc_id, n_shingles and component_id."""
    return similarity_join.link_similar(table(spark, tables_dir, "documents"))


def vectors_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster of sixteen and its distance to the centroid: vec_id, cluster,
    distance, cluster_inertia, inertia and the SHA-256 of the centroid."""
    found = centroids.cluster(table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid", digest).withColumnRenamed("centroid", "centroid_sha256")


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens, with a
    checksum of its tokens. The tokenizer's file lies in the folder that TOKENIZER_DIR names."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vectors_whitened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 32 leading principal components, one row for each: vec_id,
    component, n, deviation (null where it exceeds 64 bits), whitened, explained, identity_error."""
    found = whitening.whiten(table(spark, tables_dir, "embeddings"))
    one = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return one.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )

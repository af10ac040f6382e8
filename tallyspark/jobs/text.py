"""Text jobs over ``<tables_dir>/text_lines.parquet`` (doc_id, line_no, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.jobs._base import table_job, writing_job
from tallyspark.plans import text as plan
from tallyspark.plans import text_index
from tallyspark.session import new_run_dir
from tallyspark.sources.tables import read_table

word_count_clean = writing_job("word_count_clean", "text_lines", plan.word_count_job, preset="clean")
word_count_clean_upper = writing_job("word_count_clean_upper", "text_lines", plan.word_count_job, preset="clean_upper")
word_count_strip_lower = writing_job("word_count_strip_lower", "text_lines", plan.word_count_job, preset="strip_lower")
word_count_upper = writing_job("word_count_upper", "text_lines", plan.word_count_job, preset="upper")
word_count_lower = writing_job("word_count_lower", "text_lines", plan.word_count_job, preset="lower")
word_count_frequent = writing_job("word_count_frequent", "text_lines", plan.word_count_job, preset="frequent", min_count=5)
char_count = writing_job("char_count", "text_lines", plan.char_count_job)
char_count_per_doc = table_job("text_lines", plan.char_count_per_doc)
word_document_frequency = table_job("text_lines", plan.word_document_frequency)
word_length_histogram = table_job("text_lines", plan.word_length_histogram)
script_word_counts = table_job("text_lines", plan.script_word_counts)
top_words_per_doc = table_job("text_lines", plan.top_words_per_doc, k=5)
tfidf_top_terms = table_job("text_lines", plan.tfidf_top_terms, k=3)
word_bigram_counts = table_job("text_lines", plan.word_bigram_counts)
approx_top_words = table_job("text_lines", plan.approx_top_words, k=100)
approx_distinct_words = table_job("text_lines", plan.approx_distinct_words)
character_frequency = table_job("text_lines", plan.character_frequency)
repeated_line_counts = table_job("text_lines", plan.repeated_line_counts)
line_length_stats = table_job("text_lines", plan.line_length_stats)


def text_search_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the search index of all text lines (by default to a fresh folder under the shared
    folder) and returns it; ``plans.text_index.look_up`` finds a word in it."""
    return text_index.write_index(read_table(spark, tables_dir, "text_lines"), output or new_run_dir(spark, "text_search_index"))

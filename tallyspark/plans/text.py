"""Word and character statistics over text lines.

Input: a DataFrame with a ``text`` column (one line per row; NULL text adds nothing) and, for
per-document statistics, ``doc_id``. Every word count is the same Spark plan - clean, case
map, split, explode, partial count, shuffle, final count - differing only in the presets of
``word_count``. The partial count before the shuffle absorbs frequent words, so a word making
up a large share of all text does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import (
    KEEP_UNDERSCORE,
    blank_special,
    char_count_kept,
    code_points,
    strip_special,
    words,
)
from tallyspark.operators.aggregate import global_sum
from tallyspark.operators.filters import at_least
from tallyspark.operators.rank import top_k_with_ties
from tallyspark.sources.sinks import write_pairs

CLEANINGS = ("none", "blank", "strip")
CASES = ("keep", "upper", "lower")


def clean_text(text: Column, cleaning: str = "blank", keep: str = KEEP_UNDERSCORE, case: str = "keep") -> Column:
    """Cleans first (specials to spaces, or deleted), then maps case with Spark's
    locale-independent full Unicode mapping ('ß' upper-cases to 'SS')."""
    if cleaning == "blank":
        text = blank_special(text, keep)
    elif cleaning == "strip":
        text = strip_special(text, keep)
    elif cleaning != "none":
        raise ValueError(f"cleaning must be one of {CLEANINGS}, not {cleaning!r}")
    if case == "upper":
        text = F.upper(text)
    elif case == "lower":
        text = F.lower(text)
    elif case != "keep":
        raise ValueError(f"case must be one of {CASES}, not {case!r}")
    return text


def word_column(text: str | Column = "text", cleaning: str = "strip", keep: str = KEEP_UNDERSCORE,
                case: str = "lower") -> Column:
    """ARRAY<STRING> of the words of a line under the given cleaning and case."""
    c = F.col(text) if isinstance(text, str) else text
    return words(clean_text(c, cleaning, keep, case))


def word_count(
    lines: DataFrame,
    cleaning: str = "blank",
    keep: str = KEEP_UNDERSCORE,
    case: str = "keep",
    min_count: int | None = None,
    text: str = "text",
) -> DataFrame:
    """(word, n): occurrences of each word over all lines, optionally only words with
    n >= ``min_count``."""
    exploded = lines.select(F.explode(word_column(text, cleaning, keep, case)).alias("word"))
    counts = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    if min_count is not None:
        counts = at_least(counts, "n", min_count)
    return counts


def word_count_clean(lines: DataFrame) -> DataFrame:
    """Specials become spaces, the underscore is kept, case is kept."""
    return word_count(lines, "blank", KEEP_UNDERSCORE, "keep")


def word_count_clean_upper(lines: DataFrame) -> DataFrame:
    """Specials become spaces, the underscore is kept, then upper-cased."""
    return word_count(lines, "blank", KEEP_UNDERSCORE, "upper")


def word_count_strip_lower(lines: DataFrame) -> DataFrame:
    """Specials are deleted so neighbours join, the underscore is kept, then lower-cased."""
    return word_count(lines, "strip", KEEP_UNDERSCORE, "lower")


def word_count_upper(lines: DataFrame) -> DataFrame:
    """No cleaning; whole lines upper-cased; punctuation stays attached to tokens."""
    return word_count(lines, "none", "", "upper")


def word_count_lower(lines: DataFrame) -> DataFrame:
    """No cleaning; whole lines lower-cased; punctuation stays attached to tokens."""
    return word_count(lines, "none", "", "lower")


def word_count_frequent(lines: DataFrame, min_count: int) -> DataFrame:
    """Every special including the underscore becomes a space, case kept; only words
    occurring at least ``min_count`` times."""
    return word_count(lines, "blank", "", "keep", min_count=min_count)


WORD_COUNT_PRESETS = ("clean", "clean_upper", "strip_lower", "upper", "lower", "frequent")


def word_count_preset(lines: DataFrame, preset: str, min_count: int | None = None) -> DataFrame:
    """The word count named ``preset``; 'frequent' needs ``min_count``, the others accept
    it as an extra threshold."""
    if preset not in WORD_COUNT_PRESETS:
        raise ValueError(f"preset must be one of {WORD_COUNT_PRESETS}, not {preset!r}")
    if preset == "frequent":
        if min_count is None:
            raise ValueError("the frequent preset needs min_count")
        return word_count_frequent(lines, min_count)
    counts = globals()[f"word_count_{preset}"](lines)
    return counts if min_count is None else at_least(counts, "n", min_count)


def word_count_job(lines: DataFrame, output: str, preset: str = "clean", min_count: int | None = None,
                   single_file: bool = False) -> DataFrame:
    """Writes ``word<TAB>n`` lines in ascending byte order of the word, unquoted (quotes
    inside tokens stay as they are), to ``output``, which must not exist. Returns the counts.
    ``single_file`` gathers the vocabulary into one part file: only for bounded vocabularies."""
    counts = word_count_preset(lines, preset, min_count).checkpoint()  # sorting and the caller read it again
    write_pairs(counts, output, "word", "n", [F.col("word")], single_file)
    return counts


def char_count_job(lines: DataFrame, output: str) -> DataFrame:
    """Writes the character count as the single line ``word<TAB>n`` to ``output``."""
    counts = char_count(lines).checkpoint()
    write_pairs(counts, output, "label", "n", [F.col("label")], single_file=True)
    return counts


def char_count(lines: DataFrame, label: str = "word") -> DataFrame:
    """(label, n): characters left in all non-NULL text after deleting every character
    outside the kept set (CR and LF included). One row, or none when there is no text."""
    rows = lines.where(F.col("text").isNotNull())
    return global_sum(rows, F.length(char_count_kept(F.col("text"))).cast("long"), label, "label", "n")


def char_count_per_doc(lines: DataFrame) -> DataFrame:
    """(doc_id, lines, chars): the character count per document."""
    rows = lines.where(F.col("text").isNotNull())
    return rows.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.length(char_count_kept(F.col("text"))).cast("long")).alias("chars"),
    )


# ---------------------------------------------------------------------------------------------
# Vocabulary statistics over the cleaned, lower-cased words (specials deleted, '_' kept)
# ---------------------------------------------------------------------------------------------


def doc_words(lines: DataFrame) -> DataFrame:
    """(doc_id, word) with one row per word occurrence (lines without a document are left
    out)."""
    rows = lines.where(F.col("doc_id").isNotNull())
    return rows.select("doc_id", F.explode(word_column("text")).alias("word"))


def doc_word_counts(lines: DataFrame) -> DataFrame:
    """(doc_id, word, n): occurrences of each word in each document."""
    return doc_words(lines).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """(word, docs, n): documents containing each word and its total occurrences. Counted per
    (doc, word) first, then per word, so both levels aggregate before their shuffle."""
    per_doc = doc_word_counts(lines)
    return per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("n"))


def word_length_histogram(lines: DataFrame) -> DataFrame:
    """(length, n, distinct_words): occurrences and distinct words per word length."""
    counts = word_count_strip_lower(lines)
    return counts.groupBy(F.length("word").alias("length")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_words")
    )


def script_of(word: Column) -> Column:
    """'hangul', 'latin', 'digits' or 'mixed' by the characters of a cleaned word."""
    return (
        F.when(word.rlike(r"\A[가-힣]+\z"), "hangul")
        .when(word.rlike(r"\A[a-zA-Z]+\z"), "latin")
        .when(word.rlike(r"\A[0-9]+\z"), "digits")
        .otherwise("mixed")
    )


def script_word_counts(lines: DataFrame) -> DataFrame:
    """(script, n, distinct_words): word occurrences by writing system."""
    counts = word_count_strip_lower(lines)
    return counts.groupBy(script_of(F.col("word")).alias("script")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_words")
    )


def top_words_per_doc(lines: DataFrame, k: int = 5) -> DataFrame:
    """(doc_id, word, n, rank): each document's k most frequent words, ties at the cut kept.
    The cut runs map-side before the shuffle, so a very large document is cut where it is read."""
    return top_k_with_ties(doc_word_counts(lines), k, "n", by=["doc_id"])


def tfidf_top_terms(lines: DataFrame, k: int = 3) -> DataFrame:
    """(doc_id, word, score, rank): the k words of each document with the highest
    tf * idf, where tf = n / words in the document and idf = ln(D / df).

    The (doc, word) counts and the document frequencies are computed when the function is
    called and kept in the checkpoint folder, so the text is read and tokenized once. With
    both sides of the frequency join stored, adaptive execution can split a word that occurs in
    every document over several tasks, or broadcast a small vocabulary.
    """
    per_doc = doc_word_counts(lines).checkpoint()
    doc_len = per_doc.groupBy("doc_id").agg(F.sum("n").alias("doc_words"))
    frequencies = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("df")).checkpoint()
    docs = doc_len.select(F.count(F.lit(1))).scalar()
    scored = per_doc.join(doc_len, "doc_id").join(frequencies, "word")
    score = (F.col("n") / F.col("doc_words")) * F.log(docs.cast("double") / F.col("df"))
    scored = scored.select("doc_id", "word", score.alias("score"))
    return top_k_with_ties(scored, k, "score", by=["doc_id"])


def word_bigram_counts(lines: DataFrame) -> DataFrame:
    """(first, second, n): adjacent word pairs within lines; a line of k words adds k - 1."""
    w = F.col("__w")
    pairs = F.when(
        F.size(w) >= 2,
        F.zip_with(
            F.slice(w, 1, F.size(w) - 1),
            F.slice(w, 2, F.size(w) - 1),
            lambda a, b: F.struct(a.alias("first"), b.alias("second")),
        ),
    )
    rows = lines.select(word_column("text").alias("__w")).select(F.explode(pairs).alias("p"))
    return rows.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n")
    )


def approx_top_words(lines: DataFrame, k: int = 100, max_items_tracked: int = 10_000) -> DataFrame:
    """(word, est_n): the k most frequent cleaned words from a frequent-items sketch
    (``approx_top_k``). Every task keeps a sketch of at most ``max_items_tracked`` items and
    the sketches are merged, so memory does not grow with the vocabulary; a count's error is
    a small fraction of all word occurrences (about 3.5 / max_items_tracked)."""
    exploded = lines.select(F.explode(word_column("text")).alias("word"))
    top = exploded.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    items = top.select(F.explode("top").alias("t"))
    return items.select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("est_n"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(distinct_words): HyperLogLog++ estimate of the number of distinct cleaned words; each
    task keeps a fixed-size sketch, merged after the shuffle."""
    exploded = lines.select(F.explode(word_column("text")).alias("word"))
    return exploded.agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


# ---------------------------------------------------------------------------------------------
# Raw line and character statistics
# ---------------------------------------------------------------------------------------------


def character_frequency(lines: DataFrame) -> DataFrame:
    """(ch, n): occurrences of every code point of the raw text, case kept."""
    chars = lines.select(F.explode(code_points(F.col("text"))).alias("ch"))
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n"))


BLANK_LINE = r"\A[ \t\n\x0B\f\r]*\z"


def repeated_line_counts(lines: DataFrame) -> DataFrame:
    """(text, occurrences, docs) for non-blank lines occurring in at least two rows."""
    rows = lines.where(F.col("text").isNotNull() & ~F.col("text").rlike(BLANK_LINE))
    per_doc = rows.groupBy("text", "doc_id").agg(F.count(F.lit(1)).alias("c"))
    per_text = per_doc.groupBy("text").agg(
        F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("docs")
    )
    return per_text.where(F.col("occurrences") >= 2)


def line_length_stats(lines: DataFrame) -> DataFrame:
    """(doc_id, lines, null_lines, empty_lines, max_chars, total_chars) per document, with
    lengths in code points."""
    length = F.length("text")
    return lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("text") == "", 1)).alias("empty_lines"),
        F.max(length).alias("max_chars"),
        F.coalesce(F.sum(length.cast("long")), F.lit(0).cast("long")).alias("total_chars"),
    )

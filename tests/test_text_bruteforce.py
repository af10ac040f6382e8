"""The word counts against a plain Python count over every text line of sf0.01 and of the
tables with nulls and repeats; Python's str.upper/str.lower apply the full Unicode case
mappings, independent of locale."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyspark.plans import text as txt
from tallyspark.sources.tables import read_table, table_path

SEP = re.compile(r"[ \t\n\r\f]+")
SPECIAL_KEEP_UNDERSCORE = re.compile(r"[^가-힣0-9a-zA-Z \t\n\x0b\f\r_]")
SPECIAL = re.compile(r"[^가-힣0-9a-zA-Z \t\n\x0b\f\r]")
CHAR_KEPT = re.compile(r"[^가-힣0-9a-zA-Z \t\x0b\f_!?.]")


def words(texts, transform):
    return Counter(w for t in texts for w in SEP.split(transform(t)) if w)


EXPECTED = {
    "word_count_clean": lambda t: SPECIAL_KEEP_UNDERSCORE.sub(" ", t),
    "word_count_clean_upper": lambda t: SPECIAL_KEEP_UNDERSCORE.sub(" ", t).upper(),
    "word_count_strip_lower": lambda t: SPECIAL_KEEP_UNDERSCORE.sub("", t).lower(),
    "word_count_upper": lambda t: t.upper(),
    "word_count_lower": lambda t: t.lower(),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_counts_match_python(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    texts = [t for t in pq.read_table(table_path(tables, "text_lines"), columns=["text"]).column("text").to_pylist()
             if t is not None]
    lines = read_table(spark, tables, "text_lines")
    for name, transform in EXPECTED.items():
        got = {r["word"]: r["n"] for r in getattr(txt, name)(lines).collect()}
        assert got == dict(words(texts, transform)), name
    five = words(texts, lambda t: SPECIAL.sub(" ", t))
    got = {r["word"]: r["n"] for r in txt.word_count_frequent(lines, 5).collect()}
    assert got == {w: n for w, n in five.items() if n >= 5}
    chars = sum(len(CHAR_KEPT.sub("", t)) for t in texts)
    assert txt.char_count(lines).first()["n"] == chars

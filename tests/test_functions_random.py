"""Column functions against plain Python versions of the same rules, on many random strings
built here (one Spark job per function)."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from tallyspark.functions.dates import month_piece, strict_date, year_piece
from tallyspark.functions.fields import split_fields
from tallyspark.functions.hours import hour_of, in_hours
from tallyspark.functions.numbers import percent, strict_int
from tallyspark.functions.text import blank_special, char_count_kept, strip_special, words

RND = random.Random(20240611)


def rand_text(alphabet: str, max_len: int = 12) -> str:
    return "".join(RND.choice(alphabet) for _ in range(RND.randint(0, max_len)))


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def py_strict_int(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def test_strict_int(spark):
    values = [rand_text("+-0123456789 a", 12) for _ in range(3000)] + [
        "2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "007", " 1", "1 ", "n/a", "", None, "٣"]
    got = one_column(spark, values).select("v", strict_int("v").alias("i")).collect()
    for r in got:
        assert r.i == py_strict_int(r.v), r.v


def py_fields(line):
    """Split at every comma after dropping trailing empty fields, as a plain string split."""
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def test_split_fields(spark):
    values = [rand_text('a,," ', 10) for _ in range(3000)] + ["", ",", ",,,", "a,,b,,", ",a"]
    got = one_column(spark, values).select("v", split_fields("v").alias("f")).collect()
    for r in got:
        assert list(r.f) == py_fields(r.v), repr(r.v)


def test_date_pieces_and_strict_dates(spark):
    values = [rand_text("0123456789-/", 11) for _ in range(3000)] + [
        "2016-02-29", "2015-02-29", "2016-5-3", "2016/05/03", "2016", "", "2016-", "-05", "2016-13-01"]
    got = one_column(spark, values).select(
        "v", year_piece("v").alias("y"), month_piece("v").alias("m"), strict_date("v").alias("d")
    ).collect()
    import datetime as dt
    for r in got:
        assert r.y == r.v.split("-")[0]
        pieces = r.v.rstrip("-").split("-") if r.v.rstrip("-") else [""]
        assert r.m == (pieces[1] if len(pieces) > 1 else None), repr(r.v)
        expected = None
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", r.v):
            try:
                expected = dt.date.fromisoformat(r.v)
            except ValueError:
                expected = None
        assert r.d == expected, repr(r.v)


def test_hours_and_ranges(spark):
    values = [rand_text("0123456789:+- x", 8) for _ in range(2000)] + ["24:00:00", "7:30", "-1:00", "", "20"]
    df = one_column(spark, values).select("v", hour_of("v").alias("h"))
    df = df.select("v", "h", in_hours("h", 20, 6).alias("night"), in_hours("h", 7, 10).alias("morning"))
    for r in df.collect():
        h = py_strict_int(r.v.split(":")[0])
        assert r.h == h, repr(r.v)
        if h is None:
            assert r.night is None and r.morning is None
        else:
            assert r.night == (h >= 20 or h < 6)
            assert r.morning == (7 <= h < 10)


KEEP = re.compile(r"[^가-힣0-9a-zA-Z \t\n\x0b\f\r_]")
KEEP_CHARS = re.compile(r"[^가-힣0-9a-zA-Z \t\x0b\f_!?.]")
ALPHABET = "aZ9_ -'.!?\t\n\r\x0b\x0c\xa0éß한ㅋ😀,"


def test_cleaning_and_words(spark):
    values = [rand_text(ALPHABET, 16) for _ in range(3000)] + [None]
    df = one_column(spark, values).select(
        "v",
        words(blank_special("v")).alias("blank"),
        words(strip_special("v")).alias("strip"),
        F.length(char_count_kept("v")).alias("chars"),
    )
    for r in df.collect():
        if r.v is None:
            assert r.blank is None and r.strip is None and r.chars is None
            continue
        blank = [w for w in re.split(r"[ \t\n\r\f]+", KEEP.sub(" ", r.v)) if w]
        strip = [w for w in re.split(r"[ \t\n\r\f]+", KEEP.sub("", r.v)) if w]
        assert list(r.blank) == blank, repr(r.v)
        assert list(r.strip) == strip, repr(r.v)
        assert r.chars == len(KEEP_CHARS.sub("", r.v)), repr(r.v)


def test_percent_matches_double_arithmetic(spark):
    pairs = [(RND.randint(0, 10_000), RND.randint(1, 10_000)) for _ in range(3000)] + [(23, 160), (1, 3), (2, 3)]
    df = spark.createDataFrame(pairs, "n bigint, total bigint").select("n", "total", percent("n", "total").alias("p"))
    for r in df.collect():
        assert r.p == math.floor(r.n / r.total * 100 * 100 + 0.5) / 100

"""Column expressions shared by the plans. All are built from Spark built-ins, so they stay
inside whole-stage code generation."""

from tallyspark.functions.dates import month_piece, strict_date, year_piece
from tallyspark.functions.fields import field, split_fields
from tallyspark.functions.hours import hour_of, in_hours, is_night
from tallyspark.functions.numbers import casualties, casualties_or_zero, percent, strict_int
from tallyspark.functions.text import (
    blank_special,
    char_count_kept,
    code_points,
    strip_special,
    words,
)

__all__ = [
    "blank_special",
    "casualties",
    "casualties_or_zero",
    "char_count_kept",
    "code_points",
    "field",
    "hour_of",
    "in_hours",
    "is_night",
    "month_piece",
    "percent",
    "split_fields",
    "strict_date",
    "strict_int",
    "strip_special",
    "words",
    "year_piece",
]

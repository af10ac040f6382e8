"""Line-oriented text input.

Feed files and documents are read with Spark's text source: one row per line, with LF, CR and
CRLF line ends removed and a leading byte-order mark skipped. Invalid UTF-8 byte sequences are
replaced by U+FFFD, as a UTF-8 decoder with replacement would do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """DataFrame(value STRING, file_name STRING) with one row per line of the given files,
    folders or globs. Pass several paths as a list: Spark does not split a path on commas."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(path_list)
    return raw.select(
        F.make_valid_utf8(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("file_name"),
    )

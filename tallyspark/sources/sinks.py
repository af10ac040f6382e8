"""Writers for ``key<TAB>value`` result lines and for result tables.

Lines are written with the text source: no header, no quoting and no escaping, so a token
holding a double quote is written as it is (the CSV writer would escape it). Doubles are
written unpadded (``50.0``). By default the target must not exist yet.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_lines(label: str, value: str) -> Column:
    return F.concat(F.col(label).cast("string"), F.lit("\t"), F.col(value).cast("string"))


def write_pairs(
    df: DataFrame,
    path: str,
    label: str,
    value: str,
    order_by: Sequence[Column | str],
    single_file: bool = False,
    mode: str = "errorifexists",
) -> None:
    """Writes ``label<TAB>value`` lines in the given order.

    The default layout is a global sort: Spark range-partitions the rows, and the part files,
    taken in name order, hold the lines in order. ``single_file`` gathers the (already
    aggregated) rows into one part file; use it only for results of bounded size.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order_cols)
        out = out.select(pair_lines(label, value).alias("value"))
    else:
        out = df.orderBy(*order_cols).select(pair_lines(label, value).alias("value"))
    out.write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes a result table as Parquet."""
    df.write.mode(mode).parquet(path)


VERSION_LOG = "_versions"


def write_version(df: DataFrame, table_dir: str) -> str:
    """Replaces a table's contents without deleting anything: the rows go to a new folder
    ``<table_dir>/v=<version>`` and, once written, the version is appended to the table's
    version log. Readers of ``read_current_version`` switch to it only then, so a failed
    write leaves the previous version current. Returns the version."""
    spark = df.sparkSession
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    df.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/v={version}")
    log = spark.createDataFrame([(version,)], "version string")
    log.write.mode("append").json(f"{table_dir.rstrip('/')}/{VERSION_LOG}")
    return version


def read_current_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest completely written version of a table written with ``write_version``."""
    log = spark.read.schema("version string").json(f"{table_dir.rstrip('/')}/{VERSION_LOG}")
    current = log.agg(F.max("version")).first()[0]
    if current is None:
        raise FileNotFoundError(f"no version of {table_dir} has been written")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={current}")

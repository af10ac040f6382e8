"""Idempotent tables written by ``foreachBatch``.

A streaming query with a checkpoint replays a micro-batch after a failure with the same batch
id and the same rows. Writing each batch to its own folder ``<table>/batch_id=<id>`` with mode
overwrite therefore makes the write exactly-once: a replay replaces the folder - written by an
earlier attempt of the same batch, and by nothing else - with identical content. Readers see the union of the batch folders (``batch_id`` becomes a column through
partition discovery) and reduce it:

* ``read_appended``: append-only results (finalized windows, ingested records) - every row;
* ``read_latest``: update-mode results (running totals) - for each key, the row of the
  greatest batch id, which holds the latest total.

Update-mode tables grow by one folder per micro-batch. ``compact_latest`` writes the latest
row of every key as a snapshot in a new folder under ``<table>/_snapshots`` (folders starting with
'_' are invisible to the batch reader) and records it in an append-only log; ``read_latest``
then reads the newest snapshot plus only the batches after it. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_snapshots"


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes every micro-batch with ``write_batch``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_dir, batch_id)

    return write


def init_table(spark: SparkSession, table_dir: str, schema: StructType | str) -> None:
    """Creates the table with an empty placeholder batch (id -1) holding the schema, so that
    readers work before the first micro-batch has written anything."""
    placeholder = batch_path(table_dir, -1)
    spark.createDataFrame([], schema).write.mode("ignore").parquet(placeholder)


def _read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every row written by any batch, without the batch id."""
    return _read_batches(spark, table_dir).drop(BATCH_COLUMN)


def _latest_snapshot(spark: SparkSession, table_dir: str) -> Row | None:
    """The newest snapshot: the batch id that it covers (upto) and its folder, or None when the
    table has none."""
    try:
        log = spark.read.schema("upto long, folder string").json(f"{table_dir.rstrip('/')}/{SNAPSHOTS}/_log")
    except AnalysisException:
        return None
    return log.orderBy(F.desc("upto")).first()


def _reduce_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COLUMN)).alias("__row"))
    return latest.select(*keys, *[F.col("__row")[c].alias(c) for c in others])


def with_snapshot(spark: SparkSession, table_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` (batch rows, with ``batch_id``) on top of the newest snapshot: the snapshot's
    rows count as written by the batch it covers, and only later batches are added."""
    newest = _latest_snapshot(spark, table_dir)
    if newest is None:
        return rows
    upto, snapshot = newest["upto"], spark.read.parquet(f"{table_dir.rstrip('/')}/{SNAPSHOTS}/{newest['folder']}")
    snapshot = snapshot.withColumn(BATCH_COLUMN, F.lit(upto).cast(rows.schema[BATCH_COLUMN].dataType))
    return snapshot.unionByName(rows.where(F.col(BATCH_COLUMN) > upto))


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """For each key, the row written by the greatest batch id (starting from the newest
    snapshot, when the table has been compacted). ``before`` leaves out that batch and later ones."""
    rows = _read_batches(spark, table_dir)
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < before)
    return _reduce_latest(with_snapshot(spark, table_dir, rows), keys)


def compact(spark: SparkSession, table_dir: str, reduce) -> int | None:
    """Writes ``reduce(rows)`` over every batch written so far (on top of the previous
    snapshot) as a new snapshot and returns the covered batch id (None or -1 when nothing is
    covered). ``reduce`` must give the same answer when applied again on top of its own
    output, as latest-per-key does. Safe while the stream runs: later batches are read on top
    of the snapshot."""
    rows = _read_batches(spark, table_dir)
    upto = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    newest = _latest_snapshot(spark, table_dir)
    if upto is None or upto < 0 or newest and upto == newest["upto"]:
        return upto
    covered = with_snapshot(spark, table_dir, rows.where(F.col(BATCH_COLUMN) <= upto))
    base = f"{table_dir.rstrip('/')}/{SNAPSHOTS}"
    folder = f"{upto}-{uuid.uuid4().hex}"  # what an interrupted attempt has left is never read
    reduce(covered).drop(BATCH_COLUMN).write.parquet(f"{base}/{folder}")
    spark.createDataFrame([(int(upto), folder)], "upto long, folder string").write.mode("append").json(f"{base}/_log")
    return upto


def compact_latest(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> int | None:
    """Snapshot of the latest row of every key (see ``compact``)."""
    return compact(spark, table_dir, lambda rows: _reduce_latest(rows, keys))


def start_query(writer, available_now: bool = True, interval: str | None = None, name: str | None = None):
    """Starts a configured ``DataStreamWriter``.

    ``available_now`` processes what has arrived and returns once it is done (for scheduled
    runs); otherwise the query keeps running, triggered every ``interval`` (such as
    '1 minute') or as soon as the previous micro-batch ends, and the caller owns the returned
    handle (``stop()``, ``awaitTermination()``). ``name`` names the query for monitoring."""
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

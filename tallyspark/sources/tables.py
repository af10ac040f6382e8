"""Parquet tables: one ``<name>.parquet`` per table in a tables folder.

Batch reads go through ``spark.read.parquet`` so that Catalyst prunes columns and pushes
filters into the scan. Stream reads use the file source on the same path, which may be one
file or a folder of parts; new parts are picked up as new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the input tables. Reading with a declared schema skips Parquet schema
# inference and fails fast when a table drifts to other types; columns are matched by name.
TABLE_SCHEMAS = {
    "incidents": (
        "incident_id BIGINT, incident_date STRING, state STRING, city_or_county STRING, "
        "address STRING, n_killed INT, n_injured INT, latitude DOUBLE, longitude DOUBLE, "
        "characteristics ARRAY<STRING>, notes STRING, reported_at TIMESTAMP"
    ),
    "feed_receipts": "file_name STRING, line_no BIGINT, incident_id BIGINT, incident_date STRING, reported_at TIMESTAMP",
    "incident_lines": "value STRING, file_name STRING, line_no BIGINT",
    "accidents": (
        "accident_id BIGINT, acc_time STRING, acc_date STRING, district STRING, road_type STRING, "
        "weather STRING, vehicle_type STRING, vehicle_color STRING, injured INT, reported_at TIMESTAMP"
    ),
    "accident_lines": "value STRING, file_name STRING, line_no BIGINT",
    "text_lines": "doc_id BIGINT, line_no INT, text STRING",
    "total_lines": "run_name STRING, line_no INT, value STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over the table, stored as one Parquet file or as a folder of parts.
    A micro-batch may be limited by its number of files or by their size, not both.

    The schema is the declared one, or else the table's own. A table without any file raises
    an error instead of giving an empty stream."""
    found = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(TABLE_SCHEMAS.get(name) or found)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    # The file source takes a single file only where a pattern matches it.
    return reader.parquet(table_path(tables_dir, f"{{{name}}}"))


def stream_folder(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming DataFrame over every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

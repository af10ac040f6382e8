"""Readers and writers: Parquet tables, raw feed lines, saved result lines."""

from tallyspark.sources.feeds import parse_accident_lines, parse_incident_lines
from tallyspark.sources.lines import read_lines
from tallyspark.sources.saved import parse_saved_lines, valid_saved_lines
from tallyspark.sources.sinks import write_pairs, write_table
from tallyspark.sources.tables import read_table, stream_table, table_path

__all__ = [
    "parse_accident_lines",
    "parse_incident_lines",
    "parse_saved_lines",
    "read_lines",
    "read_table",
    "stream_table",
    "table_path",
    "valid_saved_lines",
    "write_pairs",
    "write_table",
]

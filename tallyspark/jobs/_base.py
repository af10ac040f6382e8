"""Binding of plans to the Parquet tables of a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import new_run_dir
from tallyspark.sources.tables import read_table

Job = Callable[[SparkSession, str], DataFrame]


def table_job(table: str, plan: Callable[..., DataFrame], doc: str | None = None, **params) -> Job:
    """A job ``job(spark, tables_dir)`` that reads ``<tables_dir>/<table>.parquet`` and
    returns ``plan(table_df, **params)``. The plan stays lazy: nothing runs until the caller
    collects or writes the result. ``doc`` replaces the generated docstring."""

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return plan(read_table(spark, tables_dir, table), **params)

    job.__name__ = plan.__name__
    job.__qualname__ = plan.__name__
    job.__doc__ = doc or f"Reads the '{table}' table and runs: {plan.__doc__ or plan.__name__}"
    return job


def writing_job(name: str, table: str, plan: Callable[..., DataFrame], **params) -> Job:
    """A job ``job(spark, tables_dir, output=None)`` that writes its result as text lines and
    returns the same rows. ``plan(table_df, output, **params)`` does both; without an output
    path the lines go to a fresh folder under the shared folder."""

    def job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
        return plan(read_table(spark, tables_dir, table), output or f"{new_run_dir(spark, name)}/lines", **params)

    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"Reads the '{table}' table and runs: {plan.__doc__}"
    return job

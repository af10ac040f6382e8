"""Every query with reference SQL returns the same rows as that SQL run by DuckDB over the
same Parquet tables (sf0.01 and the small table copy with nulls and repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from tallyspark.jobs import accidents, analytics, feeds, incidents, saved, streams, text
from tallyspark.oracles import reference_sql
from tests.rows import assert_same_rows

JOB_MODULES = [incidents, accidents, feeds, saved, text, analytics, streams]
TABLES = ["incidents", "incident_lines", "accidents", "accident_lines", "text_lines", "total_lines", "feed_receipts"]


def job_for(name):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise LookupError(name)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    result = con.execute(sql)
    return result.fetchall(), [d[0] for d in result.description]


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    expected, columns = duckdb_rows(tables_dir, reference_sql()[name])
    df = job_for(name)(spark, tables_dir)
    assert df.columns == columns, f"{name}: columns {df.columns} vs {columns}"
    assert_same_rows(df.collect(), expected, name)

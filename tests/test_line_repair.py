"""Quarantined incident lines are repaired where exactly one reading is possible."""

from __future__ import annotations

import re

import pytest

from tallyspark.jobs import feeds
from tallyspark.sources.tables import read_table
from tests.rows import assert_same_rows

INTEGER, DEGREES = re.compile(r"[+-]?[0-9]+"), re.compile(r"([+-]?[0-9]+(\.[0-9]+)?)?")


def _readings(value: str):
    parts = value.split(",")
    for i in range(5, len(parts) - 3):
        a, b, lat, lon = (p.strip(" ") for p in parts[i : i + 4])
        if INTEGER.fullmatch(a) and INTEGER.fullmatch(b) and DEGREES.fullmatch(lat) and DEGREES.fullmatch(lon) and max(abs(int(a)), abs(int(b))) < 2**31:
            yield parts[1], parts[2], int(a), int(b)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_line_is_somewhere(spark, data_root, tmp_path, scale):
    tables, out = f"{data_root}/{scale}", str(tmp_path / "out")
    quarantined = feeds.quarantine_incident_lines(spark, tables).collect()
    expected = [(r.file_name, r.line_no, *found[0]) for r in quarantined if len(found := list(_readings(r.value))) == 1]
    assert_same_rows(feeds.repair_incident_lines(spark, tables, out).collect(), expected)
    assert expected
    left = spark.read.parquet(f"{out}/quarantine").count()
    assert left + len(expected) + feeds.parse_incident_lines(spark, tables).count() == read_table(spark, tables, "incident_lines").count()


def test_ambiguous_and_short_lines_stay(spark, tmp_path):
    rows = ["1,2016-05-03,Ohio,Akron,\"1 Main St, Apt 2\",1,2,41.0,-81.5", "1,2016-05-03,Ohio,Akron,1 Main St, 1 , +2,,,tag||tag, more", "1,d,s,c,a,x,1,2,3,4,5", "1,d,s,c,a,n/a,0,1,1", "", "1,d,s,c,a,1"]
    spark.createDataFrame([(v, "f.csv", i) for i, v in enumerate(rows)], "value string, file_name string, line_no long").write.parquet(str(tmp_path / "incident_lines.parquet"))
    got = feeds.repair_incident_lines(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("f.csv", 0, "2016-05-03", "Ohio", 1, 2), ("f.csv", 1, "2016-05-03", "Ohio", 1, 2)]

"""Streaming jobs over tables of many small files: the number of batches follows the data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tallyspark.jobs import streams
from tallyspark.sources.tables import TABLE_SCHEMAS
from tallyspark.streaming import windows
from tallyspark.streaming.sinks import init_table
from tests.rows import assert_same_rows

HOURS = [dt.datetime(2016, 1, 5, hour, tzinfo=dt.timezone.utc) for hour in (1, 2, 7)]

# Made up for these tests: one row per file, in the columns of the declared schemas.
ROWS = {
    "incident_lines": [(f"{i},2016-01-0{i},Ohio,Akron,1 Main St,{i},2,41.1,-81.5", f"feed_{i}.csv", 0) for i in range(1, 4)],
    "incidents": [(i, "2016-01-04", "Ohio", None, None, i, 2, None, None, None, None, hour) for i, hour in enumerate(HOURS)],
    "text_lines": [(i, 0, f"one line, {i}") for i in range(3)],
    "accidents": [(i, "23:10:00", "2016-01-04", None, None, None, None, "Red", 0, hour) for i, hour in enumerate(HOURS)],
}


@pytest.mark.parametrize("job, table, written, expected", [
    (streams.incremental_incident_ingest, "incident_lines", "/records",
     [(f"feed_{i}.csv", 0, f"2016-01-0{i}", "Ohio", i, 2) for i in range(1, 4)]),
    (streams.streaming_hourly_report_counts, "incidents", "/totals", [(hour.astimezone().replace(tzinfo=None), 1, i + 2) for i, hour in enumerate(HOURS)]),
    (streams.streaming_word_count, "text_lines", "", [("one", 3), ("line", 3), ("0", 1), ("1", 1), ("2", 1)]),
    (streams.streaming_state_casualties, "incidents", "", [("Ohio", 9)]),
    (streams.upsert_incident_reports, "incidents", "", [(*row[:-1], row[-1].astimezone().replace(tzinfo=None)) for row in ROWS["incidents"]]),
    (streams.streaming_daily_casualties_watermark, "incidents", "/totals", [(dt.date(2016, 1, 4), 3, 9, 0, False)]),
    (streams.streaming_night_color_counts, "accidents", "", [("Red", 3, False), ("total", 3, True)]),
])
def test_small_files_share_a_batch(spark, tmp_path, job, table, written, expected):
    for row in ROWS[table]:
        spark.createDataFrame([row], TABLE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/work").collect(), expected)
    assert sorted(x for x in os.listdir(f"{tmp_path}/work/output{written}") if x.startswith("batch_id=")) == ["batch_id=-1", "batch_id=0"]
    assert_same_rows(job(spark, str(tmp_path), f"{tmp_path}/single", files_per_batch=1).collect(), expected)


def test_windows_close_without_the_earlier_batches(spark, tmp_path):
    reports = spark.createDataFrame(ROWS["incidents"], TABLE_SCHEMAS["incidents"])
    out = str(tmp_path)
    windows_of = [windows.hourly_reports(reports.where(f"incident_id = {i}")) for i in range(3)]
    init_table(spark, f"{out}/totals", windows_of[0].schema)
    windows.update_windows(windows_of[0], 0, out)
    windows.update_windows(windows_of[1], 1, out)
    os.rename(f"{out}/totals", f"{out}/elsewhere")  # the last batch needs only what the one before it left
    windows.update_windows(windows_of[2], 2, out)
    closed = spark.read.parquet(f"{out}/closed").select("batch_id", "reports", "casualties").collect()
    assert_same_rows(closed, [(2, 1, 2), (2, 1, 3)])

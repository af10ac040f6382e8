"""Overdue feed lines: the same result for any split into files, whichever stream runs ahead."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tallyspark.jobs import streams
from tests.rows import assert_same_rows


def _deliver(source: str, folder: str, name: str, start: float, stop: float, files: int) -> None:
    """A stretch of the table, in its order, as so many files."""
    rows = pq.read_table(f"{source}/{name}.parquet").sort_by("reported_at")
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    cuts = [int(rows.num_rows * (start + (stop - start) * i / files)) for i in range(files + 1)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        path = f"{folder}/{name}.parquet/{start:.2f}-{stop:.2f}-{i}.parquet"
        pq.write_table(rows.slice(a, b - a), path)
        os.utime(path, (1_600_000_000 + 1000 * start + i,) * 2)  # the stream reads them in this order


@pytest.mark.parametrize("steps", [
    [("feed_receipts", 0, 0.7, 2), ("incidents", 0, 0.3, 1), ("incidents", 0.3, 1, 3), ("feed_receipts", 0.7, 1, 1)],
    [("incidents", 0, 1, 2), ("feed_receipts", 0, 0.1, 1), ("feed_receipts", 0.1, 1, 3)],
])
def test_any_split_and_restarts(spark, sf001, tmp_path, steps):
    expected = streams.overdue_feed_lines(spark, sf001).collect()
    assert expected
    folder, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _deliver(sf001, folder, "feed_receipts", 0, 0, 1)
    _deliver(sf001, folder, "incidents", 0, 0, 1)
    for step in steps:
        _deliver(sf001, folder, step[0], *step[1:])
        got = streams.overdue_feed_lines(spark, folder, work, files_per_batch=1)
    assert_same_rows(got.collect(), expected)

"""Streaming jobs: files land in several runs (a stop and restart between them) and the
maintained result must equal the batch result over all the data, with nothing lost or
counted twice. Inputs are the sf0.01 tables split into several Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyspark.plans import accidents as accident_plans
from tallyspark.plans import feeds as feed_plans
from tallyspark.plans import incidents as incident_plans
from tallyspark.plans import text as text_plans
from tallyspark.sources.tables import stream_folder, table_path
from tallyspark.streaming import ingest, totals, windows
from tests.rows import assert_same_rows


def split_table(src: str, dest: str, parts: int, sort_by: str | None = None,
                whole: str | None = None) -> list[str]:
    """Writes the table at ``src`` as ``parts`` Parquet files (in ``sort_by`` order) into
    ``dest``, returning their paths without placing them in a landing folder yet. With
    ``whole``, rows sharing that column's value stay in one file."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    paths = []
    if whole:
        keys = sorted(set(table.column(whole).to_pylist()))
        group = {k: i * parts // len(keys) for i, k in enumerate(keys)}
        part_of = [group[k] for k in table.column(whole).to_pylist()]
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        if whole:
            chunk = table.filter([p == i for p in part_of])
        else:
            chunk = table.slice(i * step, step)
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def land(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


@pytest.fixture
def staged(tmp_path, sf001):
    def make(table: str, parts: int, sort_by: str | None = None, whole: str | None = None):
        files = split_table(table_path(sf001, table), str(tmp_path / f"{table}-files"), parts, sort_by, whole)
        return files, str(tmp_path / f"{table}-landing"), str(tmp_path / f"{table}-work")
    return make


def _run_twice(spark, files, landing, schema, build, run, work):
    """Lands the first files, runs, lands the rest, runs again with the same checkpoint."""
    land(files[:2], landing)
    run(build(stream_folder(spark, landing, schema, 1)), f"{work}/out", f"{work}/ck")
    land(files[2:], landing)
    return run(build(stream_folder(spark, landing, schema, 1)), f"{work}/out", f"{work}/ck")


def test_state_totals_survive_restart(spark, sf001, staged):
    files, landing, work = staged("incidents", 4, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    _run_twice(spark, files, landing, full.schema, totals.state_casualty_totals, totals.run_update_query, work)
    got = totals.current_totals(spark, f"{work}/out", ["state"], ["state", "casualties"])
    assert_same_rows(got.collect(), incident_plans.casualties_by_state(full).collect(), "state totals")


def test_night_color_counts_stream(spark, sf001, staged):
    files, landing, work = staged("accidents", 3, "reported_at")
    full = spark.read.parquet(table_path(sf001, "accidents"))
    _run_twice(spark, files, landing, full.schema, totals.night_color_running_counts, totals.run_update_query, work)
    got = totals.current_totals(spark, f"{work}/out", ["color", "is_total"], ["color", "n", "is_total"])
    assert_same_rows(got.collect(), accident_plans.night_color_counts(full).collect(), "night colors")


def test_word_count_stream(spark, sf001, staged):
    files, landing, work = staged("text_lines", 3)
    full = spark.read.parquet(table_path(sf001, "text_lines"))
    _run_twice(spark, files, landing, full.schema, totals.clean_word_running_counts, totals.run_update_query, work)
    got = totals.current_totals(spark, f"{work}/out", ["word"], ["word", "n"])
    assert_same_rows(got.collect(), text_plans.word_count_clean(full).collect(), "words")


def test_hourly_windows_close_once(spark, sf001, staged):
    files, landing, work = staged("incidents", 4, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    _run_twice(spark, files, landing, full.schema, windows.hourly_reports, windows.run_window_query, work)
    closed = windows.closed_windows(spark, f"{work}/out")
    # Each window is appended once, with its final counts, and all but the last two have closed.
    assert closed.groupBy("window_start").count().where("count > 1").count() == 0
    expected = windows.hourly_reports(full).select("window_start", "reports", "casualties")
    assert closed.exceptAll(expected).isEmpty() and closed.count() >= expected.count() - 2
    got = windows.current_windows(spark, f"{work}/out", "window_start")
    assert got.where("closed").count() == closed.count()
    assert_same_rows(got.drop("closed").collect(), expected.collect(), "hourly windows")


def test_daily_casualties_drop_only_late_reports(spark, sf001, staged):
    files, landing, work = staged("incidents", 4)
    full = spark.read.parquet(table_path(sf001, "incidents"))
    _run_twice(spark, files[::-1], landing, full.schema, windows.daily_casualties, windows.run_window_query, work)
    expected: dict = {}
    for r in full.select("incident_date", "n_killed", "n_injured", "reported_at").collect():
        try:
            day = dt.datetime.strptime(r.incident_date or "", "%Y-%m-%d") if len(r.incident_date or "") == 10 else None
        except ValueError:
            continue
        if day and r.n_killed is not None and r.n_injured is not None:
            counts = expected.setdefault(day.date(), [0, 0, 0])
            late = r.reported_at >= day + dt.timedelta(days=31)
            counts[0] += not late
            counts[1] += 0 if late else r.n_killed + r.n_injured
            counts[2] += late
    got = windows.current_windows(spark, f"{work}/out", "day").drop("closed").collect()
    assert_same_rows(got, [(day, *counts) for day, counts in expected.items()], "days")
    assert sum(c[2] for c in expected.values()) > 0


def test_feed_ingest_exactly_once(spark, sf001, staged, tmp_path):
    files, landing, work = staged("incident_lines", 3, "file_name", whole="file_name")
    full = spark.read.parquet(table_path(sf001, "incident_lines"))
    out, ck = f"{work}/out", f"{work}/ck"
    land(files[:1], landing)
    ingest.run_feed_ingest(stream_folder(spark, landing, full.schema, 1), out, ck)
    land(files[1:], landing)
    # The first file is delivered again under another Parquet name: its feed files are known.
    again = str(tmp_path / "again.parquet")
    os.link(files[0], again)
    land([again], landing)
    ingest.run_feed_ingest(stream_folder(spark, landing, full.schema, 1), out, ck)
    records = ingest.ingested_records(spark, out)
    assert_same_rows(records.collect(), feed_plans.incident_records(full).collect(), "records")
    quarantine = ingest.ingested_quarantine(spark, out).select("file_name", "line_no", "value", "reason")
    assert_same_rows(quarantine.collect(), feed_plans.incident_quarantine(full).collect(), "quarantine")


def test_upsert_keeps_latest_report(spark, sf001, staged, tmp_path):
    files, landing, work = staged("incidents", 3, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    out, ck = f"{work}/out", f"{work}/ck"
    land(files[:2], landing)
    ingest.run_report_upsert(stream_folder(spark, landing, full.schema, 1), out, ck)
    # An old batch is replayed after newer reports were applied.
    replay = str(tmp_path / "replay.parquet")
    os.link(files[0], replay)
    land(files[2:] + [replay], landing)
    ingest.run_report_upsert(stream_folder(spark, landing, full.schema, 1), out, ck)
    got = ingest.read_report_table(spark, out)
    expected = incident_plans.latest_incident_reports(full)
    assert got.count() == full.select("incident_id").distinct().count()
    assert_same_rows(got.collect(), expected.collect(), "upsert")
    assert got.where(F.col("incident_id").isNull()).count() == 0


def test_compaction_keeps_current_totals(spark, sf001, staged):
    from tallyspark.streaming.sinks import compact_latest, read_latest

    files, landing, work = staged("incidents", 4, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    out, ck = f"{work}/out", f"{work}/ck"
    land(files[:2], landing)
    totals.run_update_query(totals.state_casualty_totals(stream_folder(spark, landing, full.schema, 1)), out, ck)
    first = compact_latest(spark, out, ["state"])
    assert first is not None and first >= 1
    land(files[2:], landing)
    totals.run_update_query(totals.state_casualty_totals(stream_folder(spark, landing, full.schema, 1)), out, ck)
    expected = incident_plans.casualties_by_state(full).collect()
    assert_same_rows(read_latest(spark, out, ["state"]).select("state", "casualties").collect(), expected, "after snapshot")
    second = compact_latest(spark, out, ["state"])
    assert second > first
    assert_same_rows(read_latest(spark, out, ["state"]).select("state", "casualties").collect(), expected, "compacted")
    assert compact_latest(spark, out, ["state"]) == second


def test_upsert_compaction(spark, sf001, staged):
    files, landing, work = staged("incidents", 3, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    out, ck = f"{work}/out", f"{work}/ck"
    land(files[:2], landing)
    ingest.run_report_upsert(stream_folder(spark, landing, full.schema, 1), out, ck)
    assert ingest.compact_report_table(spark, out) >= 1
    land(files[2:], landing)
    ingest.run_report_upsert(stream_folder(spark, landing, full.schema, 1), out, ck)
    expected = incident_plans.latest_incident_reports(full).collect()
    assert_same_rows(ingest.read_report_table(spark, out).collect(), expected, "upsert after snapshot")


def test_replayed_batches_write_each_row_once(spark, sf001, tmp_path):
    from tallyspark.streaming.sinks import init_table

    lines = spark.read.parquet(table_path(sf001, "incident_lines"))
    first = lines.where(F.col("file_name") <= "incidents_000_00001.csv")
    rest = lines.where(F.col("file_name") > "incidents_000_00001.csv")
    out = str(tmp_path / "ingest")
    from tallyspark.sources.feeds import INCIDENT_RECORD_COLUMNS, parse_incident_lines, quarantined, valid_records

    empty = parse_incident_lines(spark.createDataFrame([], lines.schema))
    init_table(spark, f"{out}/records", valid_records(empty, INCIDENT_RECORD_COLUMNS).schema)
    init_table(spark, f"{out}/quarantine", quarantined(empty).schema)
    init_table(spark, f"{out}/lines", empty.select("file_name", "line_no").schema)
    # Batch 0 is applied, then replayed; batch 1 carries the rest plus a re-delivered file.
    ingest.ingest_feed_batch(first, 0, out)
    ingest.ingest_feed_batch(first, 0, out)
    ingest.ingest_feed_batch(rest.unionByName(first), 1, out)
    ingest.ingest_feed_batch(rest.unionByName(first), 1, out)
    assert_same_rows(ingest.ingested_records(spark, out).collect(), feed_plans.incident_records(lines).collect(), "records")

    incidents = spark.read.parquet(table_path(sf001, "incidents"))
    table = str(tmp_path / "upsert")
    init_table(spark, table, incidents.schema)
    older = incidents.where("reported_at < '2016-01-01'")
    newer = incidents.where("reported_at >= '2016-01-01'")
    ingest.upsert_reports_batch(older, 0, table)
    ingest.upsert_reports_batch(newer, 1, table)
    ingest.upsert_reports_batch(newer, 1, table)
    ingest.upsert_reports_batch(older, 2, table)
    got = ingest.read_report_table(spark, table)
    assert_same_rows(got.collect(), incident_plans.latest_incident_reports(incidents).collect(), "upsert replay")


@pytest.mark.parametrize("table, build, keys, columns, batch", [
    ("incidents", totals.state_casualty_totals, ["state"], ["state", "casualties"],
     incident_plans.casualties_by_state),
    ("accidents", totals.night_color_running_counts, ["color", "is_total"], ["color", "n", "is_total"],
     accident_plans.night_color_counts),
    ("text_lines", totals.clean_word_running_counts, ["word"], ["word", "n"], text_plans.word_count_clean),
])
def test_running_totals_on_odd_tables(spark, data_root, tmp_path, table, build, keys, columns, batch):
    odd = os.path.join(data_root, "odd")
    files = split_table(table_path(odd, table), str(tmp_path / "files"), 3)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    full = spark.read.parquet(table_path(odd, table))
    _run_twice(spark, files, landing, full.schema, build, totals.run_update_query, work)
    got = totals.current_totals(spark, f"{work}/out", keys, columns)
    assert_same_rows(got.collect(), batch(full).select(*columns).collect(), table)


def test_upsert_on_odd_tables(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    files = split_table(table_path(odd, "incidents"), str(tmp_path / "files"), 3, "reported_at")
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    full = spark.read.parquet(table_path(odd, "incidents"))
    _run_twice(spark, files, landing, full.schema, lambda s: s, ingest.run_report_upsert, work)
    got = ingest.read_report_table(spark, f"{work}/out")
    assert_same_rows(got.collect(), incident_plans.latest_incident_reports(full).collect(), "odd upsert")


def test_continuous_query_with_interval(spark, sf001, staged):
    files, landing, work = staged("incidents", 2, "reported_at")
    full = spark.read.parquet(table_path(sf001, "incidents"))
    land(files, landing)
    query = totals.run_update_query(
        totals.state_casualty_totals(stream_folder(spark, landing, full.schema, 1)),
        f"{work}/out", f"{work}/ck", available_now=False, name="state_totals_test", interval="1 second",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = totals.current_totals(spark, f"{work}/out", ["state"], ["state", "casualties"])
    assert_same_rows(got.collect(), incident_plans.casualties_by_state(full).collect(), "continuous")

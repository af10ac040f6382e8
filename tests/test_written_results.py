"""Jobs that write their result, and feeds in which every line is of one kind."""

from __future__ import annotations

import pytest

from tallyspark.jobs import feeds, saved, text

LINE = "1,2016-05-03,Ohio,Akron,1 Main St,1,2,41.0,-81.5"


@pytest.mark.parametrize("job", [text.word_count_clean, text.word_count_frequent, text.char_count])
def test_written_lines_are_the_returned_rows(spark, sf0001, tmp_path, job):
    rows = job(spark, sf0001, str(tmp_path / "out")).collect()
    lines = [r.value for r in spark.read.option("lineSep", "\n").text(str(tmp_path / "out")).collect()]
    assert rows and sorted(lines) == sorted(f"{r[0]}\t{r[1]}" for r in rows)


@pytest.mark.parametrize("job", [saved.rank_saved_totals, saved.share_from_saved_counts])
def test_saved_totals_are_written_for_each_run(spark, sf0001, tmp_path, job):
    rows = job(spark, sf0001, str(tmp_path / "out")).count()
    assert rows == spark.read.option("recursiveFileLookup", True).text(str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("job", [text.word_count_upper, text.char_count, saved.rank_saved_totals, saved.share_from_saved_counts])
def test_written_results_are_not_computed_again(spark, sf0001, job):
    assert job(spark, sf0001).inputFiles() == []


@pytest.mark.parametrize(("lines", "valid", "invalid"), [([LINE], 1, 0), (["short"], 0, 1), ([], 0, 0)])
def test_feeds_of_one_kind_give_empty_tables(spark, tmp_path, lines, valid, invalid):
    rows = [(line, "feed.csv", i) for i, line in enumerate(lines)]
    for table in ("incident_lines", "accident_lines"):
        spark.createDataFrame(rows, "value string, file_name string, line_no long").write.parquet(str(tmp_path / f"{table}.parquet"))
    assert feeds.parse_incident_lines(spark, str(tmp_path)).count() == valid
    assert feeds.quarantine_incident_lines(spark, str(tmp_path)).count() == invalid
    assert feeds.parse_accident_lines(spark, str(tmp_path)).count() + feeds.quarantine_accident_lines(spark, str(tmp_path)).count() == len(lines)

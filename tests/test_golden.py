"""Golden cases: tiny inputs built here, with results worked out by hand.

All rows are invented for these tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyspark.plans import accidents as acc
from tallyspark.plans import feeds
from tallyspark.plans import text as txt
from tallyspark.sources.lines import read_lines
from tallyspark.sources.sinks import write_pairs

INCIDENT_LINES = [
    "1,2013-01-05,Ohio,a,b,1,3",
    "2,2013-02-10,Texas,a,b,0,2",
    "3,2014-01-20,Texas,a,b,2,3",
    "4,2014-03-01,Utah,a,b,4,0,extra,fields",
    "5,2018-03-31,Iowa,a,b,0,0",
    "6,2018-02-14,New York,a,b,1,1",
]

ACCIDENT_LINES = [
    "1,19:59:59,x,x,x,x,x,red",
    "2,20:00:00,x,x,x,x,x,white",
    "3,23:30:00,x,x,x,x,x,white",
    "4,00:00:00,x,x,x,x,x,white",
    "5,05:59:59,x,x,x,x,x,black",
    "6,06:00:00,x,x,x,x,x,black",
    "7,3:15:00,x,x,x,x,x,black",
    "8,21:00:00,x,x,x,x,x,0",
    "9,22:00:00,x,x,x,x,x,red",
    "10,01:00:00,x,x,x,x,x,blue",
]

TEXT_LINES = ["Don't stop, don't!", "snake_case e-mail E-MAIL", "한글 한글. ㅋㅋ", "", "Straße café\tstop?"]


def lines_df(spark, values):
    rows = [(v, "feed.csv", i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value string, file_name string, line_no bigint")


def text_df(spark, values):
    rows = [(1, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id bigint, line_no int, text string")


def pairs(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def ordered(df, key, value, order):
    return [(r[key], r[value]) for r in df.orderBy(*order).collect()]


# ---------------------------------------------------------------------------------------------
# Incident feed lines
# ---------------------------------------------------------------------------------------------


def test_casualty_totals_by_each_key(spark):
    lines = lines_df(spark, INCIDENT_LINES)
    assert pairs(feeds.casualty_totals_from_lines(lines, "year"), "year", "casualties") == {
        "2013": 6, "2014": 9, "2018": 2}
    assert pairs(feeds.casualty_totals_from_lines(lines, "month"), "month", "casualties") == {
        "01": 9, "02": 4, "03": 4}
    assert pairs(feeds.casualty_totals_from_lines(lines, "-state"), "state", "casualties") == {
        "Iowa": 0, "New York": 2, "Ohio": 4, "Texas": 7, "Utah": 4}


def test_ranked_totals_collapse_ties_to_greatest_key(spark):
    lines = lines_df(spark, INCIDENT_LINES)
    month = feeds.casualties_ranked_from_lines(lines, "month")
    assert ordered(month, "month", "casualties", ["rank"]) == [("01", 9), ("03", 4)]
    state = feeds.casualties_ranked_from_lines(lines, "state")
    assert ordered(state, "state", "casualties", ["rank"]) == [
        ("Texas", 7), ("Utah", 4), ("New York", 2), ("Iowa", 0)]
    assert [r["rank"] for r in state.orderBy("rank").collect()] == [1, 2, 3, 4]


def test_unknown_key_flag_is_refused_before_reading(spark):
    with pytest.raises(ValueError):
        feeds.casualty_totals_from_lines(None, "-city")


@pytest.mark.parametrize(
    "line",
    [
        "id,date,state,a,b,killed,injured",       # header
        '1,2013-01-05,Ohio,a,"b, c",1,3',          # quoted comma shifts the fields
        "1,2013-01-05,Ohio,a,b,1,",                # field 6 missing
        "1,2013-01-05,Ohio,a,b, 1,3",              # integers are not trimmed
        "1,2013-01-05,Ohio,a,b,2147483648,1",      # outside 32 bits
    ],
)
def test_malformed_incident_line_fails_or_is_dropped(spark, line):
    lines = lines_df(spark, [line])
    with pytest.raises(PySparkException):
        feeds.casualty_totals_from_lines(lines, "state", "fail").collect()
    assert feeds.casualty_totals_from_lines(lines, "state", "drop").count() == 0


def test_signs_empty_keys_and_no_wrapping(spark):
    lines = lines_df(spark, [
        "1,2013-01-05,Ohio,a,b,+1,-3",
        "1,2013-01-05,,a,b,1,3",
        "1,2013-01-05,Utah,a,b,2147483647,1",
    ])
    got = pairs(feeds.casualty_totals_from_lines(lines, "state", "fail"), "state", "casualties")
    assert got == {"Ohio": -2, "": 4, "Utah": 2147483648}


def test_month_needs_a_second_date_piece(spark):
    lines = lines_df(spark, ["1,2016,Ohio,a,b,1,1", "2,2016-5-3,Ohio,a,b,1,1", "3,2016-05-03,Ohio,a,b,1,1"])
    assert pairs(feeds.casualty_totals_from_lines(lines, "month", "drop"), "month", "casualties") == {"5": 2, "05": 2}
    with pytest.raises(PySparkException):
        feeds.casualty_totals_from_lines(lines, "month", "fail").collect()
    # The year job accepts the same lines: '2016' is its own year.
    assert pairs(feeds.casualty_totals_from_lines(lines, "year", "fail"), "year", "casualties") == {"2016": 6}


def test_parse_and_quarantine_partition_the_lines(spark):
    values = INCIDENT_LINES + ["", "id,date,state,a,b,killed,injured", "1,x,y", "9,2015-01-01,Ohio,a,b,n/a,1"]
    lines = lines_df(spark, values)
    records = feeds.incident_records(lines)
    quarantine = feeds.incident_quarantine(lines)
    assert records.count() + quarantine.count() == len(values)
    reasons = {r["value"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {
        "": "too_few_fields",
        "id,date,state,a,b,killed,injured": "bad_integer",
        "1,x,y": "too_few_fields",
        "9,2015-01-01,Ohio,a,b,n/a,1": "bad_integer",
    }


def test_totals_job_writes_sorted_lines_and_rank_folder(spark, tmp_path):
    out = str(tmp_path / "out")
    feeds.casualty_totals_job(lines_df(spark, INCIDENT_LINES), out, "state")
    assert spark.read.text(out).count() == 5
    first = [r.value for r in spark.read.text(out).collect()]
    assert sorted(first) == ["Iowa\t0", "New York\t2", "Ohio\t4", "Texas\t7", "Utah\t4"]
    ranked = [r.value for r in spark.read.text(out + "/Rank").collect()]
    assert sorted(ranked) == sorted(["Texas\t7", "Utah\t4", "New York\t2", "Iowa\t0"])
    with pytest.raises(Exception):
        feeds.casualty_totals_job(lines_df(spark, INCIDENT_LINES), out, "state")


# ---------------------------------------------------------------------------------------------
# Accident feed lines and the typed accident table
# ---------------------------------------------------------------------------------------------


def test_night_color_counts_and_shares_from_lines(spark):
    lines = lines_df(spark, ACCIDENT_LINES)
    counts = feeds.night_color_counts_from_lines(lines)
    assert {(r.color, r.n, r.is_total) for r in counts.collect()} == {
        ("black", 2, False), ("blue", 1, False), ("red", 1, False), ("white", 3, False), ("total", 7, True)}
    shares = feeds.night_color_share_from_lines(lines)
    assert ordered(shares, "color", "pct", ["rank"]) == [("white", 42.86), ("black", 28.57), ("red", 14.29)]


def typed_accidents(spark, rows):
    return spark.createDataFrame(
        [(i, t, "2016-01-01", "d", c) for i, (t, c) in enumerate(rows)],
        "accident_id bigint, acc_time string, acc_date string, district string, vehicle_color string",
    )


def test_night_share_keeps_every_color_with_shared_ranks(spark):
    rows = [(line.split(",")[1], line.split(",")[7]) for line in ACCIDENT_LINES]
    shares = acc.night_color_share(typed_accidents(spark, rows))
    got = {(r.color, r.n, r.pct, r.rank) for r in shares.collect()}
    assert got == {("white", 3, 42.86, 1), ("black", 2, 28.57, 2), ("blue", 1, 14.29, 3), ("red", 1, 14.29, 3)}


@pytest.mark.parametrize(
    "line, expected",
    [
        ("1,12:00:00", {}),                                  # color is not read by day
        ("1,22:00:00,x,x,x,x,x,,y", {"": 1, "total": 1}),    # an inner empty field is a value
        ("1,24:00:00,x,x,x,x,x,red", {"red": 1, "total": 1}),  # no range check
        ("1,22:00:00,x,x,x,x,x,00", {"00": 1, "total": 1}),    # the sentinel is exactly '0'
    ],
)
def test_accident_line_cases(spark, line, expected):
    counts = feeds.night_color_counts_from_lines(lines_df(spark, [line]), "fail")
    assert pairs(counts, "color", "n") == expected


@pytest.mark.parametrize("line", ["1,22:00:00", "1,22:00:00,x,x,x,x,x,", "1,ab:00:00,x,x,x,x,x,red"])
def test_malformed_night_line_fails(spark, line):
    with pytest.raises(PySparkException):
        feeds.night_color_counts_from_lines(lines_df(spark, [line]), "fail").collect()
    assert feeds.night_color_counts_from_lines(lines_df(spark, [line]), "drop").count() == 0


def test_color_named_total_is_counted_once(spark):
    counts = feeds.night_color_counts_from_lines(
        lines_df(spark, ["1,22:00:00,x,x,x,x,x,total", "2,22:00:00,x,x,x,x,x,red"]))
    assert {(r.color, r.n, r.is_total) for r in counts.collect()} == {
        ("total", 1, False), ("red", 1, False), ("total", 2, True)}


def test_percent_rounds_in_operation_order(spark):
    rows = [("22:00:00", "red")] * 23 + [("22:00:00", f"c{i}") for i in range(137)]
    shares = acc.night_color_share(typed_accidents(spark, rows))
    assert pairs(shares, "color", "pct")["red"] == 14.37


def test_hour_ranges_wrap_midnight(spark):
    rows = [("19:00:00", "a"), ("20:00:00", "b"), ("05:00:00", "c"), ("06:00:00", "d"), ("7:30", "e")]
    df = typed_accidents(spark, rows)
    assert set(pairs(acc.color_counts_in_hours(df, 20, 6), "color", "n")) == {"b", "c"}
    assert set(pairs(acc.color_counts_in_hours(df, 6, 8), "color", "n")) == {"d", "e"}


def test_empty_accident_input_gives_no_rows(spark):
    empty = typed_accidents(spark, [("10:00:00", "red")]).where("false")
    assert acc.night_color_counts(empty).count() == 0
    assert acc.night_color_share(empty).count() == 0


# ---------------------------------------------------------------------------------------------
# Text
# ---------------------------------------------------------------------------------------------


def words_of(df):
    return pairs(df, "word", "n")


def test_word_counts_of_every_preset(spark):
    lines = text_df(spark, TEXT_LINES)
    assert words_of(txt.word_count_clean(lines)) == {
        "Don": 1, "E": 1, "MAIL": 1, "Stra": 1, "caf": 1, "don": 1, "e": 2, "mail": 1,
        "snake_case": 1, "stop": 2, "t": 2, "한글": 2}
    assert words_of(txt.word_count_clean_upper(lines)) == {
        "CAF": 1, "DON": 2, "E": 3, "MAIL": 2, "SNAKE_CASE": 1, "STOP": 2, "STRA": 1, "T": 2, "한글": 2}
    assert words_of(txt.word_count_strip_lower(lines)) == {
        "caf": 1, "dont": 2, "email": 2, "snake_case": 1, "stop": 2, "strae": 1, "한글": 2}
    assert words_of(txt.word_count_upper(lines)) == {
        "CAFÉ": 1, "DON'T": 1, "DON'T!": 1, "E-MAIL": 2, "SNAKE_CASE": 1, "STOP,": 1, "STOP?": 1,
        "STRASSE": 1, "ㅋㅋ": 1, "한글": 1, "한글.": 1}
    assert words_of(txt.word_count_lower(lines)) == {
        "café": 1, "don't": 1, "don't!": 1, "e-mail": 2, "snake_case": 1, "stop,": 1, "stop?": 1,
        "straße": 1, "ㅋㅋ": 1, "한글": 1, "한글.": 1}
    assert words_of(txt.word_count_frequent(lines, 1)) == {
        "Don": 1, "E": 1, "MAIL": 1, "Stra": 1, "caf": 1, "case": 1, "don": 1, "e": 2, "mail": 1,
        "snake": 1, "stop": 2, "t": 2, "한글": 2}
    assert words_of(txt.word_count_frequent(lines, 2)) == {"e": 2, "stop": 2, "t": 2, "한글": 2}
    assert pairs(txt.char_count(lines), "label", "n") == {"word": 59}


def test_vertical_tab_and_no_break_space(spark):
    lines = text_df(spark, ["a\x0bb c\xa0d e\x0cf"])
    assert set(words_of(txt.word_count_clean(lines))) == {"a\x0bb", "c", "d", "e", "f"}
    assert "cd" in words_of(txt.word_count_strip_lower(lines))
    assert "c\xa0d" in words_of(txt.word_count_lower(lines))
    assert pairs(txt.char_count(lines), "label", "n") == {"word": 10}


def test_char_count_edges(spark):
    assert txt.char_count(text_df(spark, ["x"]).where("false")).count() == 0
    assert pairs(txt.char_count(text_df(spark, ["", ""])), "label", "n") == {"word": 0}
    assert pairs(txt.char_count(text_df(spark, ["a\nb"])), "label", "n") == {"word": 2}
    assert txt.word_count_clean(text_df(spark, [None, ""])).count() == 0


def test_emoji_is_one_special_character(spark):
    lines = text_df(spark, ["a😀b"])
    assert words_of(txt.word_count_clean(lines)) == {"a": 1, "b": 1}
    assert pairs(txt.character_frequency(lines), "ch", "n") == {"a": 1, "😀": 1, "b": 1}


def test_bigrams_stay_within_lines(spark):
    lines = text_df(spark, ["a b c", "d", "e f"])
    got = {(r["first"], r["second"]): r["n"] for r in txt.word_bigram_counts(lines).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("e", "f"): 1}


def test_top_words_keep_ties_at_the_cut(spark):
    lines = text_df(spark, ["a a a b b c d e f g"])
    got = {r["word"]: r["rank"] for r in txt.top_words_per_doc(lines, 2).collect()}
    assert got == {"a": 1, "b": 2}
    got = {r["word"]: r["rank"] for r in txt.top_words_per_doc(lines, 3).collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 3, "f": 3, "g": 3}


# ---------------------------------------------------------------------------------------------
# Reading and writing lines
# ---------------------------------------------------------------------------------------------


def test_read_lines_decodes_utf8_with_replacement(spark, tmp_path):
    path = tmp_path / "in.txt"
    path.write_bytes(bytes.fromhex("EFBBBF610D0A620D630A0A64FF"))
    got = [r.value for r in read_lines(spark, str(path)).collect()]
    assert got == ["a", "b", "c", "", "d�"]


def test_write_pairs_is_unquoted_unpadded_and_refuses_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([('"hi"', 50.0), ("b", 14.29)], "label string, pct double")
    out = str(tmp_path / "pairs")
    write_pairs(df, out, "label", "pct", [F.col("pct").desc()], single_file=True)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
        assert fh.read() == '"hi"\t50.0\nb\t14.29\n'
    with pytest.raises(Exception):
        write_pairs(df, out, "label", "pct", [F.col("pct").desc()])


def test_saved_totals_round_trip_through_files(spark, tmp_path):
    from tallyspark.plans.saved_totals import rank_saved_totals
    from tallyspark.sources.saved import read_saved_lines, read_totals

    totals = spark.createDataFrame([("Ohio", 4), ("Texas", 7), ("Utah", 4)], "state string, casualties bigint")
    out = str(tmp_path / "state_run")
    write_pairs(totals, out, "state", "casualties", [F.col("state")])
    back = {(r.run_name, r.label, r.measure) for r in read_totals(spark, out).collect()}
    assert back == {("state_run", "Ohio", 4), ("state_run", "Texas", 7), ("state_run", "Utah", 4)}
    ranked = rank_saved_totals(read_saved_lines(spark, out))
    assert [(r.label, r.measure, r.rank) for r in ranked.orderBy("rank").collect()] == [("Texas", 7, 1), ("Utah", 4, 2)]


def test_generic_ranking_api(spark):
    from tallyspark.plans.incidents import casualties_ranked

    rows = [(i, d, s, 0, k) for i, (d, s, k) in enumerate(
        [("2013-01-05", "Ohio", 4), ("2013-02-10", "Texas", 2), ("2014-01-20", "Texas", 5),
         ("2014-03-01", "Utah", 4), ("2018-03-31", "Iowa", 0), ("2018-02-14", "New York", 2)])]
    df = spark.createDataFrame(rows, "incident_id bigint, incident_date string, state string, n_killed int, n_injured int")
    keep = casualties_ranked(df, "-month", "keep")
    assert {(r.month, r.casualties, r.rank) for r in keep.collect()} == {("01", 9, 1), ("02", 4, 2), ("03", 4, 2)}
    collapse = casualties_ranked(df, "month", "collapse")
    assert {(r.month, r.casualties, r.rank) for r in collapse.collect()} == {("01", 9, 1), ("03", 4, 2)}
    with pytest.raises(ValueError):
        casualties_ranked(df, "-city")


def test_versioned_table_replaces_contents_without_deleting(spark, tmp_path):
    from tallyspark.sources.sinks import read_current_version, write_version

    table = str(tmp_path / "table")
    first = write_version(spark.createDataFrame([(1,)], "x int"), table)
    second = write_version(spark.createDataFrame([(2,), (3,)], "x int"), table)
    assert first < second
    assert sorted(r.x for r in read_current_version(spark, table).collect()) == [2, 3]
    assert os.path.isdir(os.path.join(table, f"v={first}"))


def read_in_file_order(folder: str) -> list[str]:
    """Lines of the part files of a result folder, taking the files in name order."""
    lines = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_written_files_are_in_key_and_rank_order(spark, sf001, tmp_path):
    from tallyspark.sources.tables import read_table

    lines = read_table(spark, sf001, "incident_lines")
    out = str(tmp_path / "by_state")
    feeds.casualty_totals_job(lines, out, "state", policy="drop")
    first = read_in_file_order(out)
    keys = [line.split("\t")[0].encode("utf-8") for line in first]
    assert keys == sorted(keys) and len(keys) == len(set(keys)) > 10
    ranked = [int(line.rsplit("\t", 1)[1]) for line in read_in_file_order(out + "/Rank")]
    assert ranked == sorted(ranked, reverse=True) and len(ranked) == len(set(ranked))

    acc_lines = read_table(spark, sf001, "accident_lines")
    night = str(tmp_path / "night")
    shares = feeds.night_color_job(acc_lines, night, policy="drop")
    counts = read_in_file_order(night)
    labels = [line.split("\t")[0].encode("utf-8") for line in counts]
    assert labels == sorted(labels) and b"total" in labels
    pct = [float(line.split("\t")[1]) for line in read_in_file_order(night + "Sort")]
    assert pct == sorted(pct, reverse=True) and len(pct) == shares.count()


def test_saved_totals_jobs_write_one_folder_per_run(spark, tmp_path):
    from tallyspark.plans.saved_totals import rank_saved_totals_job, share_from_saved_counts_job

    # Made-up saved result lines of two runs.
    rows = [("color_a", 0, "red\t3"), ("color_a", 1, "blue\t5"), ("color_a", 2, "total\t10"),
            ("color_a", 3, "gray\t3"), ("state_b", 0, "Ohio\t7"), ("state_b", 1, "Utah 2")]
    lines = spark.createDataFrame(rows, "run_name string, line_no int, value string")
    ranked_out, share_out = str(tmp_path / "ranked"), str(tmp_path / "shares")
    rank_saved_totals_job(lines, ranked_out, policy="drop")
    share_from_saved_counts_job(lines, share_out, policy="drop")
    assert read_in_file_order(os.path.join(ranked_out, "run_name=color_a")) == ["total\t10", "blue\t5", "red\t3"]
    assert read_in_file_order(os.path.join(ranked_out, "run_name=state_b")) == ["Ohio\t7"]
    assert read_in_file_order(os.path.join(share_out, "run_name=color_a")) == ["blue\t50.0", "red\t30.0"]
    assert not os.path.exists(os.path.join(share_out, "run_name=state_b"))


def test_word_count_job_writes_unquoted_lines_in_byte_order(spark, tmp_path):
    out = str(tmp_path / "words")
    txt.word_count_job(text_df(spark, ['say "hi" Hi hi']), out, "lower")
    assert read_in_file_order(out) == ['"hi"\t1', "hi\t2", "say\t1"]
    single = str(tmp_path / "chars")
    txt.char_count_job(text_df(spark, TEXT_LINES), single)
    assert read_in_file_order(single) == ["word\t59"]

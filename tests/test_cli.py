"""The command line runs the batch programs over text files written here (made-up lines)."""

from __future__ import annotations

import os

import pytest

from tallyspark.__main__ import main, table_jobs


def write_text(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def read_folder(folder):
    out = []
    for name in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_casualties_program(spark, tmp_path):
    src = write_text(tmp_path / "in.csv", ["1,2013-01-05,Ohio,a,b,1,3", "2,2013-02-10,Texas,a,b,0,2",
                                          "3,2014-01-20,Texas,a,b,2,3"])
    out = str(tmp_path / "out")
    assert main(["casualties", src, out, "-state"], spark) == 0
    assert read_folder(out) == ["Ohio\t4", "Texas\t7"]
    assert read_folder(out + "/Rank") == ["Texas\t7", "Ohio\t4"]


def test_unknown_key_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        main(["casualties", str(tmp_path / "missing"), str(tmp_path / "out"), "-city"], spark)


def test_word_and_char_count_programs(spark, tmp_path):
    src = write_text(tmp_path / "doc.txt", ["Don't stop, don't!", "snake_case e-mail E-MAIL"])
    out = str(tmp_path / "words")
    main(["word-count", src, out, "--preset", "frequent", "--min-count", "2"], spark)
    assert read_folder(out) == ["t\t2"]
    out2 = str(tmp_path / "chars")
    main(["char-count", src, out2], spark)
    assert read_folder(out2) == ["word\t37"]


def test_night_colors_program(spark, tmp_path):
    src = write_text(tmp_path / "acc.csv", ["1,22:00:00,x,x,x,x,x,red", "2,23:00:00,x,x,x,x,x,red",
                                           "3,01:00:00,x,x,x,x,x,blue", "4,12:00:00"])
    out = str(tmp_path / "night")
    main(["night-colors", src, out], spark)
    assert read_folder(out) == ["blue\t1", "red\t2", "total\t3"]
    assert read_folder(out + "Sort") == ["red\t66.67", "blue\t33.33"]


def test_job_runner(spark, sf0001, tmp_path):
    assert "casualties_by_state" in table_jobs()
    out = str(tmp_path / "table")
    main(["job", "casualties_by_state", sf0001, out], spark)
    assert spark.read.parquet(out).count() > 0


def test_single_file_outputs(spark, tmp_path):
    src = write_text(tmp_path / "in.csv", ["1,2013-01-05,Ohio,a,b,1,3", "2,2013-02-10,Texas,a,b,0,2",
                                          "3,2014-01-20,Texas,a,b,2,3", "4,2014-03-01,Utah,a,b,4,0"])
    out = str(tmp_path / "out")
    main(["casualties", src, out, "-state", "--single-file"], spark)
    for folder in (out, out + "/Rank"):
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1
    assert read_folder(out) == ["Ohio\t4", "Texas\t7", "Utah\t4"]
    assert read_folder(out + "/Rank") == ["Texas\t7", "Utah\t4"]


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(table_jobs())
    assert {"casualties_by_state", "word_count_clean", "streaming_word_count", "night_color_share"} <= set(listed)

"""Command line: run the batch programs over raw text files, or any job over a tables folder.

    python -m tallyspark casualties IN OUT -state [--policy drop] [--single-file]
    python -m tallyspark night-colors IN OUT [--policy drop] [--single-file]
    python -m tallyspark word-count IN OUT [--preset clean|clean_upper|strip_lower|upper|lower|frequent] [--min-count N] [--single-file]
    python -m tallyspark char-count IN OUT
    python -m tallyspark job NAME TABLES_DIR OUT
    python -m tallyspark list

IN is a file, folder or glob of text files (several may be given, separated by commas). OUT
must not exist. Results are ``key<TAB>value`` lines in key order, or a Parquet table for
``job``. Submit with spark-submit to run on a cluster; the session settings come from there.
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys

from pyspark.sql import SparkSession

from tallyspark.plans.text import WORD_COUNT_PRESETS as WORD_PRESETS


def table_jobs() -> dict:
    """Every ``job(spark, tables_dir)`` of the jobs package, by name."""
    from tallyspark.jobs import accidents, analytics, feeds, incidents, saved, streams, text

    jobs = {}
    for module in (incidents, accidents, feeds, saved, text, analytics, streams):
        for name, obj in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(obj):
                continue
            params = list(inspect.signature(obj).parameters)
            if obj.__module__.startswith("tallyspark.jobs") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = obj
    return jobs


def _paths(arg: str) -> list[str]:
    return [p for p in arg.split(",") if p]


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyspark", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    c = sub.add_parser("casualties", help="casualty totals per year, month or state, then the ranking")
    c.add_argument("input")
    c.add_argument("output")
    c.add_argument("key", help="-year, -month or -state")
    c.add_argument("--policy", choices=("fail", "drop"), default="fail")
    c.add_argument("--single-file", action="store_true", help="write each output as one part file")

    n = sub.add_parser("night-colors", help="night accident counts per color, then the shares")
    n.add_argument("input")
    n.add_argument("output")
    n.add_argument("--policy", choices=("fail", "drop"), default="fail")
    n.add_argument("--single-file", action="store_true", help="write each output as one part file")

    w = sub.add_parser("word-count", help="word counts of text lines")
    w.add_argument("input")
    w.add_argument("output")
    w.add_argument("--preset", choices=WORD_PRESETS, default="clean")
    w.add_argument("--min-count", type=int, default=None)
    w.add_argument("--single-file", action="store_true", help="write one part file (bounded vocabularies)")

    ch = sub.add_parser("char-count", help="characters left after cleaning")
    ch.add_argument("input")
    ch.add_argument("output")

    j = sub.add_parser("job", help="run a job over a folder of Parquet tables")
    j.add_argument("name")
    j.add_argument("tables_dir")
    j.add_argument("output")

    sub.add_parser("list", help="list the jobs")
    # A key flag such as '-state' would be read as an option; pass it on as 'state' and let
    # the job accept or refuse it.
    argv = [a[1:] if re.fullmatch(r"-[a-z]{2,}", a) else a for a in argv]
    return parser.parse_args(argv)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.command == "list":
        for name in sorted(table_jobs()):
            print(name)
        return 0

    from tallyspark.plans import feeds
    from tallyspark.plans import text as text_plans
    from tallyspark.sources.lines import read_lines
    from tallyspark.sources.sinks import write_table

    if args.command == "casualties":
        feeds.check_key_flag(args.key)  # refused before any session starts or file is read
    spark = spark or SparkSession.builder.appName(f"tallyspark {args.command}").getOrCreate()

    if args.command == "casualties":
        feeds.casualty_totals_job(read_lines(spark, _paths(args.input)), args.output, args.key, args.policy,
                                  args.single_file)
    elif args.command == "night-colors":
        feeds.night_color_job(read_lines(spark, _paths(args.input)), args.output, args.policy, args.single_file)
    elif args.command in ("word-count", "char-count"):
        lines = read_lines(spark, _paths(args.input)).withColumnRenamed("value", "text")
        if args.command == "char-count":
            text_plans.char_count_job(lines, args.output)
        else:
            if args.preset == "frequent" and args.min_count is None:
                raise SystemExit("the frequent preset needs --min-count")
            text_plans.word_count_job(lines, args.output, args.preset, args.min_count, args.single_file)
    elif args.command == "job":
        jobs = table_jobs()
        if args.name not in jobs:
            raise SystemExit(f"unknown job {args.name!r}; see 'python -m tallyspark list'")
        write_table(jobs[args.name](spark, args.tables_dir), args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

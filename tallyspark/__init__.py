"""tallyspark: Spark DataFrame jobs for incident casualties, night accidents and text statistics.

The package is layered the way a Spark user composes a job:

* ``functions``  - Column expressions (strict integers, date pieces, hours, text cleaning).
* ``operators``  - small DataFrame -> DataFrame building blocks (grouped sums, ranks,
  shares, latest-report selection, top-k with ties).
* ``sources``    - readers and writers (Parquet tables, raw feed lines, saved result lines).
* ``plans``      - the analytics themselves, as DataFrame -> DataFrame functions.
* ``streaming``  - Structured Streaming versions with durable, restartable sinks.
* ``jobs``       - entry points of the form ``job(spark, tables_dir)`` that load the
  Parquet tables of a folder and run one plan over them.
"""

__version__ = "0.1.0"

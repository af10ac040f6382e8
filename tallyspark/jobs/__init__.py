"""Jobs of the form ``job(spark, tables_dir) -> DataFrame``: each reads the Parquet tables it
needs from ``tables_dir`` and returns the lazy result of one plan."""

"""The named jobs. Each public job is a function of ``(spark, tables_dir)`` that reads the
tables it needs from ``tables_dir`` (``<name>.parquet``) and returns a DataFrame."""

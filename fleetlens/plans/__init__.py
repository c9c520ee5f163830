"""Ready-made reports: each function takes a session and a folder of trace tables.

A report reads the Parquet tables it needs from ``data_dir`` (``<name>.parquet``
per table), runs one lazy plan, stages whatever the report is defined to
store under the session's shared checkpoint folder, and returns the result as
a DataFrame.  Constants ending in ``_SQL`` state the same results in plain SQL
over tables registered under their own names; the tests run them in DuckDB.
"""

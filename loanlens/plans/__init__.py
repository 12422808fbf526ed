"""Named jobs. Each takes ``(spark, base_dir)``, where ``base_dir`` holds one
``<table>.parquet`` per raw table, and returns a DataFrame.

Modules also carry check SQL (DuckDB dialect, over views named like the raw
tables) for the jobs whose result SQL can state exactly; the test suite
compares each job with its SQL.
"""

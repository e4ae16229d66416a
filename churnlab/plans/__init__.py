"""Runnable jobs: each takes a SparkSession and the folder of stored tables and
returns a DataFrame.  SQL constants (DuckDB dialect) beside a job state the same
result for DuckDB over the same tables (registered as views under their
names); the tests compare the two."""

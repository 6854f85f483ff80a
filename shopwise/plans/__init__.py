"""Ready jobs: each takes a SparkSession and a folder of Parquet tables.

Jobs read the tables they need under their declared schemas and return the
operator's result; those that store tables write to the session's warehouse.
Beside most jobs is a DuckDB statement of the same result (``*_SQL``), used
by the tests as an independent check.
"""

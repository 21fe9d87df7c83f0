"""Named queries. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

Where a query's result can be stated in plain SQL, the module also holds that SQL as a
constant named after what it computes; it is written for DuckDB over the same Parquet tables
registered as views under their table names, and the tests compare the two.
"""

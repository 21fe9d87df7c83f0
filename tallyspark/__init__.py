"""tallyspark: batch and streaming analytics jobs written against the PySpark DataFrame API.

Subpackages:

* ``functions`` -- Column-to-Column building blocks (duration parsing, tokenizing, fractions,
  temperature units, calendar spans).
* ``sources`` -- readers and writers: Parquet tables, delimited text with declared schemas and
  quarantine folders, JSON show documents, stacking of shards whose columns differ.
* ``operators`` -- DataFrame-to-DataFrame jobs for each subject area: broadcast logs, prose
  text, TV show documents, drive fleet statistics, weather readings and exact fractions.
* ``plans`` -- the named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.
* ``streaming`` -- incremental versions of some queries built on Structured Streaming.
"""

__version__ = "0.1.0"

"""Jobs: each public function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``review_exports.parquet``,
``landing_files.parquet`` and ``ingest_log.parquet``.  Where a job has a
DuckDB statement that states its result, the statement is a module constant
named after what it computes; the tests compare the two.
"""

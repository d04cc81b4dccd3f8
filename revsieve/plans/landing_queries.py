"""Jobs over the landing listing and the ingest log (metadata-sized inputs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.operators.ranking import rank_in_order
from revsieve.sources import landing
from revsieve.sources.tables import ingest_log, landing_files, review_exports


def latest_export_file(spark: SparkSession, tables_dir: str, pattern: str = "*.csv") -> DataFrame:
    """The newest export file in the landing folder; fails when none qualifies."""
    return landing.latest_export_file(landing_files(spark, tables_dir), pattern)


LATEST_EXPORT_FILE_SQL = """
SELECT file_path, modified_at FROM landing_files
WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
  AND size_bytes > 0
ORDER BY modified_at DESC, file_path LIMIT 1
"""


def validate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file with the reason it is skipped, or ``ok``."""
    return landing.validate_landing_files(landing_files(spark, tables_dir))


VALIDATED_LANDING_FILES_SQL = """
WITH h AS (
  SELECT *, list_filter(['discount_percentage', 'rating', 'user_id', 'user_name', 'review_id', 'review_title', 'review_content'],
                        lambda r: NOT list_contains(list_transform(string_split(header_line, ','), lambda x: trim(x, ' ')), r)) AS m
  FROM landing_files
), r AS (
  SELECT file_path, header_line, m,
    CASE WHEN starts_with(file_name, '.') OR starts_with(file_name, '_') THEN 'hidden'
         WHEN NOT suffix(file_name, '.csv') THEN 'not_csv'
         WHEN size_bytes = 0 THEN 'empty'
         WHEN header_line IS NULL OR len(m) > 0 THEN 'bad_header'
         ELSE 'ok' END AS reason
  FROM h
)
SELECT file_path, reason, reason = 'ok' AS picked, CASE WHEN header_line IS NOT NULL THEN m END AS missing FROM r
"""


def pending_files_in_order(listing: DataFrame, log: DataFrame) -> DataFrame:
    """Files a restarted ingest still has to load, with their load order and last run status."""
    pending = landing.pending_files(listing, log).join(
        landing.last_run_status(log), ["file_name", "modified_at"], "left"
    )
    ranked = rank_in_order(pending, landing.newest_first(), "ingest_order")
    return ranked.select("ingest_order", "file_path", "file_name", "modified_at", "last_status")


def pending_ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files not yet ingested, in the order a restarted ingest loads them."""
    return pending_files_in_order(landing_files(spark, tables_dir), ingest_log(spark, tables_dir))


_PENDING_SQL = """
WITH e AS (
  SELECT * FROM landing_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AND size_bytes > 0
), done AS (
  SELECT DISTINCT file_name, modified_at FROM ingest_log WHERE upper(trim(status, WS)) = 'SUCCEEDED'
), last AS (
  SELECT file_name, modified_at,
         arg_max(CASE WHEN finished_at IS NULL THEN 'UNFINISHED' ELSE upper(trim(status, WS)) END,
                 (started_at, run_id)) AS last_status
  FROM ingest_log GROUP BY file_name, modified_at
), p AS (
  SELECT e.file_path, e.file_name, e.modified_at, last.last_status
  FROM e LEFT JOIN last USING (file_name, modified_at)
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.file_name = e.file_name AND d.modified_at = e.modified_at)
)
"""


def _pending_sql() -> str:
    from revsieve.plans.sqlparts import WS_CHARS_SQL

    return _PENDING_SQL.replace("WS", WS_CHARS_SQL)


PENDING_INGEST_FILES_SQL = _pending_sql() + """
SELECT CAST(row_number() OVER (ORDER BY modified_at DESC, file_path) AS INTEGER) AS ingest_order,
       file_path, file_name, modified_at, last_status FROM p
"""


def reconcile_ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Succeeded runs with their reported row count checked against the rows present."""
    runs = landing.succeeded_runs(ingest_log(spark, tables_dir)).select("run_id", "file_name", "modified_at", "rows_written")
    files = landing_files(spark, tables_dir).select("file_path", "file_name", "modified_at")
    counts = review_exports(spark, tables_dir).groupBy("export_file").agg(F.count(F.lit(1)).alias("n"))
    found = (
        runs.join(files, ["file_name", "modified_at"], "left")
        .join(counts, F.col("file_path") == F.col("export_file"), "left")
        .groupBy("run_id", "file_name", "rows_written")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_found"))
    )
    return found.select(
        "run_id", "file_name", "rows_written", "rows_found", (F.col("rows_written") == F.col("rows_found")).alias("matches")
    )


def _reconcile_sql() -> str:
    from revsieve.plans.sqlparts import WS_CHARS_SQL

    return f"""
WITH runs AS (SELECT * FROM ingest_log WHERE upper(trim(status, {WS_CHARS_SQL})) = 'SUCCEEDED'),
counts AS (SELECT export_file, count(*) AS n FROM review_exports GROUP BY export_file),
f AS (
  SELECT r.run_id, r.file_name, r.rows_written, coalesce(sum(c.n), 0) AS rows_found
  FROM runs r LEFT JOIN landing_files l ON l.file_name = r.file_name AND l.modified_at = r.modified_at
  LEFT JOIN counts c ON c.export_file = l.file_path
  GROUP BY r.run_id, r.file_name, r.rows_written
)
SELECT run_id, file_name, rows_written, CAST(rows_found AS BIGINT) AS rows_found, rows_written = rows_found AS matches FROM f
"""


RECONCILED_RUNS_SQL = _reconcile_sql()

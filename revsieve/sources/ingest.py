"""Promote export files from the landing zone to the raw zone, recording each run.

The raw zone is a Parquet table partitioned by ``export_file``; a file's rows are
written with dynamic partition overwrite, so a replayed ingest replaces the
partition instead of duplicating it.  The ingest log is an append-only Parquet
table of runs.  The landing folder is never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from revsieve.operators.ranking import rank_in_order
from revsieve.schema import EXPORT_COLUMNS
from revsieve.sources import landing
from revsieve.sources.selection import rows_of_file, rows_of_files

LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("modified_at", TimestampType(), False),
        StructField("started_at", TimestampType(), False),
        StructField("finished_at", TimestampType(), True),
        StructField("status", StringType(), True),
        StructField("rows_written", LongType(), True),
        StructField("error", StringType(), True),
    ]
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored there; errors other than a missing path are raised."""
    try:
        spark.read.schema(LOG_SCHEMA).parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def init_ingest_log(spark: SparkSession, log_path: str, history: DataFrame | None = None) -> None:
    """Create the ingest log at ``log_path`` (optionally from an existing log) unless it exists."""
    if _path_exists(spark, log_path):
        return
    _append_runs(log_path, history if history is not None else spark.createDataFrame([], LOG_SCHEMA))


def read_ingest_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def _append_runs(log_path: str, runs: DataFrame) -> None:
    value = lambda f: F.col(f.name) if f.name in runs.columns else F.lit(None)
    runs.select(*[value(f).cast(f.dataType).alias(f.name) for f in LOG_SCHEMA.fields]).write.mode("append").parquet(log_path)


def _next_run_id(log: DataFrame) -> int:
    top = log.agg(F.max("run_id")).first()[0]
    return (top or 0) + 1


def raw_zone_schema(exports: DataFrame) -> StructType:
    return StructType([exports.schema[c] for c in EXPORT_COLUMNS])


def _write_raw(rows: DataFrame, raw_path: str) -> None:
    (
        rows.select(*EXPORT_COLUMNS)
        .hint("rebalance", "export_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_file")
        .parquet(raw_path)
    )


def read_raw_zone(spark: SparkSession, raw_path: str, schema: StructType) -> DataFrame:
    """The raw zone with its columns in export order (no partition type inference)."""
    ordered = StructType([f for f in schema.fields if f.name != "export_file"] + [schema["export_file"]])
    return spark.read.schema(ordered).parquet(raw_path).select(*EXPORT_COLUMNS)


def ingest_latest_export(
    spark: SparkSession,
    listing: DataFrame,
    exports: DataFrame,
    log_path: str,
    raw_path: str,
    pattern: str = "*.csv",
    check: Callable[[Row], None] | None = None,
) -> DataFrame:
    """Load the newest eligible file not yet ingested; return its rows read back from the raw zone.

    Raises ``FileNotFoundError`` (and writes nothing) when no file qualifies.
    ``check`` gets the chosen file's listing row before anything is written; an
    error that it raises leaves the raw zone and the log as they were.
    """
    log = read_ingest_log(spark, log_path)
    chosen = landing.pending_files(listing, log, pattern).orderBy(*landing.newest_first()).limit(1).collect()
    if not chosen:
        raise FileNotFoundError(f"no export file left to ingest matching {pattern!r}")
    f = chosen[0]
    if check:
        check(f)
    started = now()
    loaded = promote_file(spark, exports, f["file_path"], raw_path)
    run = (_next_run_id(log), f["file_name"], f["modified_at"], started, now(), landing.SUCCEEDED, loaded.count(), None)
    _append_runs(log_path, spark.createDataFrame([run], LOG_SCHEMA))
    return loaded


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def promote_file(spark: SparkSession, exports: DataFrame, file_path: str, raw_path: str) -> DataFrame:
    """Store one file's rows in the raw zone, replacing what it holds of that file, and read them back."""
    _write_raw(rows_of_file(exports, file_path), raw_path)
    return rows_of_file(read_raw_zone(spark, raw_path, raw_zone_schema(exports)), file_path)


def promote_files(spark: SparkSession, exports: DataFrame, raw_path: str) -> DataFrame:
    """Store the rows of several files in the raw zone, as :func:`promote_file` does for one; returns the whole raw zone."""
    _write_raw(exports, raw_path)
    return read_raw_zone(spark, raw_path, raw_zone_schema(exports))


def log_runs(spark: SparkSession, log_path: str, runs: list[tuple]) -> int:
    """Log finished runs (all columns of the log but the first) in one go; returns the first one's number."""
    first = _next_run_id(read_ingest_log(spark, log_path))
    if runs:
        _append_runs(log_path, spark.createDataFrame([(first + i, *run) for i, run in enumerate(runs)], LOG_SCHEMA))
    return first


class LoggedRun:
    """A run that is logged when it takes a file, and again when it ends.

    A run that stops in between, whatever the reason, leaves only its first
    entry, so the file counts as not yet done.
    """

    def __init__(self, spark: SparkSession, log_path: str, file: Row):
        self.spark, self.log_path, self.file = spark, log_path, file
        self.run_id, self.started = _next_run_id(read_ingest_log(spark, log_path)), now()
        self._log(None, None, None, None)

    def _log(self, finished: dt.datetime | None, status: str | None, rows: int | None, error: str | None) -> None:
        entry = (self.run_id, self.file["file_name"], self.file["modified_at"], self.started, finished, status, rows, error)
        _append_runs(self.log_path, self.spark.createDataFrame([entry], LOG_SCHEMA))

    def succeeded(self, rows: int) -> None:
        self._log(now(), landing.SUCCEEDED, rows, None)

    def rejected(self, error: Exception) -> None:
        """The file itself is at fault: no later run takes it."""
        self._log(now(), landing.FAILED, None, str(error))

    def stopped(self, error: BaseException) -> None:
        """The run failed before its end: a later run takes the file again."""
        self._log(None, landing.FAILED, None, f"{type(error).__name__}: {error}")


def run_entries(log: DataFrame) -> DataFrame:
    """One row per run of a log: its last entry."""
    last = F.max_by(F.struct(*[f.name for f in LOG_SCHEMA.fields]), F.struct(F.col("finished_at").isNotNull(), F.col("status").isNotNull()))
    return log.groupBy("run_id").agg(last.alias("run")).select("run.*")


def settled_files(log: DataFrame, attempts: int) -> DataFrame:
    """Files (name and time) that a run finished or rejected, or that so many runs failed on."""
    return (
        run_entries(log)
        .groupBy("file_name", "modified_at")
        .agg(F.bool_or(F.col("finished_at").isNotNull()).alias("done"), F.count_if(F.col("finished_at").isNull()).alias("failed"))
        .where(F.col("done") | (F.col("failed") >= attempts))
        .select("file_name", "modified_at")
    )


def drain_landing_backlog(
    spark: SparkSession,
    listing: DataFrame,
    exports: DataFrame,
    log_path: str,
    raw_path: str,
    pattern: str = "*.csv",
) -> DataFrame:
    """Load every pending export file exactly once, in ingest order.

    Repeating the single-file ingest until nothing qualifies loads the pending
    files newest first, ties by path; this does the same in one pass: one
    partitioned write of all pending files, one count per file, and one
    appended log run per file.  ``load_round`` is the round that single-file
    ingest would have loaded the file in.  A second run finds nothing and
    returns no rows.
    """
    log = read_ingest_log(spark, log_path)
    pending = rank_in_order(landing.pending_files(listing, log, pattern), landing.newest_first(), "load_round")
    pending = pending.select("load_round", "file_path", "file_name", "modified_at").checkpoint(eager=True)
    if not pending.take(1):
        return spark.createDataFrame([], "file_path string, load_round int, rows_loaded bigint")
    started = now()
    rows = rows_of_files(exports, pending)
    _write_raw(rows, raw_path)
    raw = read_raw_zone(spark, raw_path, raw_zone_schema(exports))
    loaded_rows = rows_of_files(raw, pending)
    counts = loaded_rows.groupBy("export_file").agg(F.count(F.lit(1)).alias("n"))
    result = (
        pending.join(counts, pending["file_path"] == counts["export_file"], "left")
        .select("file_path", "file_name", "modified_at", "load_round", F.coalesce("n", F.lit(0)).cast("long").alias("rows_loaded"))
        .checkpoint(eager=True)
    )
    finished = now()
    first_id = _next_run_id(log)
    _append_runs(
        log_path,
        result.select(
            (F.lit(first_id - 1) + F.col("load_round")).alias("run_id"),
            "file_name",
            "modified_at",
            F.lit(started).alias("started_at"),
            F.lit(finished).alias("finished_at"),
            F.lit(landing.SUCCEEDED).alias("status"),
            F.col("rows_loaded").alias("rows_written"),
        ),
    )
    return result.select("file_path", "load_round", "rows_loaded")

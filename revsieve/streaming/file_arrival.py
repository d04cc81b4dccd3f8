"""Run per-file jobs as export files land.

The stream source lists the landing folder with the ``binaryFile`` format and
selects only path, modification time and length, so file contents are not
read by the source.  Each micro-batch is handled in ``foreachBatch``: every
file's header line is read, the file is checked against the export rules,
and the rows are read with a declared all-text schema
(:func:`revsieve.sources.csv_files.read_export_files`) and handed to the job.  Export files can carry different headers, which
one positional CSV stream schema cannot map by name; reading each file by its
own header keeps every column in place.

Each micro-batch (files up to ``max_bytes_per_trigger`` in all) runs as one
distributed job; the per-file stages group by ``export_file``, so every file
is still cleaned, de-duplicated and reported alone.  Progress is
checkpointed, so a restart resumes after the last committed file.  Every
per-file result lands in its own partition folder, which is replaced as a
whole, so a replayed micro-batch replaces what it wrote, also by nothing if a
file no longer gives any rows.
Late-landing files keep an old modification time; the source forgets, and
ignores, files that are older than the newest one by more than ``max_file_age``.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from revsieve.operators.profiles import quality_counts
from revsieve.plans import pipelines
from revsieve.schema import PAYLOAD_COLUMNS, REQUIRED_COLUMNS
from revsieve.sources import csv_files
from revsieve.sources.curated_table import CuratedTable
from revsieve.sources.folders import replace_partitions
from revsieve.sources.landing import glob_to_regex
from revsieve.sources.csv_files import parse_header

# A micro-batch costs some seconds whatever it holds, so small files are taken many at once.
BYTES_PER_TRIGGER = 8 << 30
SKIP_SCHEMA = "export_file string, reason string, missing array<string>"


def landing_stream(
    spark: SparkSession, landing_dir: str, max_bytes_per_trigger: int = BYTES_PER_TRIGGER, max_file_age: str = "36500d"
) -> DataFrame:
    """New files of the landing folder, oldest modification first, up to a total size per trigger."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", max_file_age)
        .option("recursiveFileLookup", "false")
        .load(landing_dir)
        .select("path", "modificationTime", "length")
    )


def _relative(path: str, relative_to: str) -> str:
    tail = relative_to.rstrip("/").split(":", 1)[-1].lstrip("/")
    p = path.split(":", 1)[-1].lstrip("/")
    return p[len(tail) + 1 :] if p.startswith(tail + "/") else path


# A batch job: (spark, rows of one or more files with export_file and file_modified, those files).
FileJob = Callable[[SparkSession, DataFrame, list[str]], None]


def _write_per_file(df: DataFrame, files: list[str], path: str, fmt: str = "parquet") -> None:
    """Write one folder per export file, replacing the folders of these files; one without rows has none afterwards."""
    writer = df.hint("rebalance", "export_file").write.partitionBy("export_file")
    if fmt == "csv":
        writer = writer.options(**csv_files.CSV_OPTIONS).option("encoding", "UTF-8")
    replace_partitions(df.sparkSession, path, "export_file", files, writer.format(fmt).save)


def per_file_batches(
    spark: SparkSession,
    relative_to: str,
    skipped_dir: str,
    job: FileJob,
    pattern: str = "*.csv",
    required: list[str] = REQUIRED_COLUMNS,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler: validate the landed files, then run ``job`` on their rows at once.

    Only the micro-batch's file entries (path, time, length) and header lines
    are collected; the stream's source lists them there, too.  Jobs keep every file's
    result apart by grouping on ``export_file``.
    """
    name_re = glob_to_regex(pattern)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok, skipped = [], []
        files = batch.collect()
        headers = csv_files.header_lines(spark, [f["path"] for f in files if f["length"]])
        for f in files:
            export_file = _relative(f["path"], relative_to)
            name = posixpath.basename(f["path"])
            reason, missing, header = None, None, None
            if name.startswith(".") or name.startswith("_"):
                reason = "hidden"
            elif not re.match(name_re, name):
                reason = "not_csv"
            elif f["length"] == 0:
                reason = "empty"
            else:
                header = headers.get(f["path"])
                names = parse_header(header) if header is not None else None
                missing = None if names is None else [c for c in required if c not in names]
                if header is None or missing:
                    reason = "bad_header"
            if reason is None:
                ok.append((f["path"], header, export_file))
            else:
                skipped.append((export_file, reason, missing))
        if skipped:
            _write_per_file(spark.createDataFrame(skipped, SKIP_SCHEMA), [name for name, *_ in skipped], skipped_dir)
        if ok:
            listed = spark.createDataFrame(ok, "file_path string, header_line string, export_file string")
            job(spark, csv_files.read_export_files(spark, listed, relative_to=relative_to, numbered=False), [name for *_, name in ok])

    return handle


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    relative_to: str,
    checkpoint_dir: str,
    skipped_dir: str,
    job: FileJob,
    available_now: bool = True,
    required: list[str] = REQUIRED_COLUMNS,
    max_bytes_per_trigger: int = BYTES_PER_TRIGGER,
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Start the landing stream with ``job`` run once per landed file.

    Files whose header lacks a ``required`` column are skipped and reported.
    """
    handler = per_file_batches(spark, relative_to, skipped_dir, job, required=required)
    writer = landing_stream(spark, landing_dir, max_bytes_per_trigger, max_file_age).writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- the per-file jobs ---------------------------------------------------------

def _labelled(rows: DataFrame) -> DataFrame:
    cleaned = pipelines.clean_full_per_file(rows, ["export_file", "file_modified"])
    return pipelines.label_full(cleaned)


def labelling_job(output_dir: str) -> FileJob:
    """Full clean and label of each file alone; each file's CSV folder is replaced."""

    def run(spark: SparkSession, rows: DataFrame, files: list[str]) -> None:
        _write_per_file(_labelled(rows).select("export_file", *pipelines.LABELLED_COLUMNS), files, output_dir, "csv")

    return run


def read_labelled_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every processed file's labelled rows, with ``export_file`` first."""
    schema = csv_files.text_schema(pipelines.LABELLED_COLUMNS).add("export_file", StringType())
    back = csv_files.read_csv_dataset(spark, output_dir, schema)
    return back.select("export_file", *[
        F.col(c).cast("boolean").alias(c) if c == "suspicious_review" else F.col(c) for c in pipelines.LABELLED_COLUMNS
    ])


def curated_table_job(folder: str) -> FileJob:
    """Label each file and merge its reviews into the curated table of a folder."""

    def run(spark: SparkSession, rows: DataFrame, files: list[str]) -> None:
        CuratedTable(spark, folder).merge(_labelled(rows), files)

    return run


def quality_job(reports_dir: str) -> FileJob:
    """Quality counts of each file, replacing that file's report row."""

    def run(spark: SparkSession, rows: DataFrame, files: list[str]) -> None:
        counts = quality_counts(rows.select("export_file", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
        _write_per_file(counts, files, reports_dir)

    return run


QUALITY_COLUMNS = [
    "export_file", "rows", "duplicate_rows", "fail_discount_format", "fail_user_id_case", "fail_user_id_length",
    "fail_user_name_digits", "blank_content", "unparsed_rating", "misaligned", "suspicious",
]


def read_quality_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    return spark.read.option("basePath", reports_dir).parquet(reports_dir).select(*QUALITY_COLUMNS)


def read_skipped(spark: SparkSession, skipped_dir: str) -> DataFrame:
    """Skipped files with their reasons; no rows if the stream skipped none."""
    try:
        spark.read.schema(SKIP_SCHEMA).parquet(skipped_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SKIP_SCHEMA)
    return spark.read.option("basePath", skipped_dir).parquet(skipped_dir).select("export_file", "reason", "missing")


def skipped_files_report(skipped: DataFrame, exports: DataFrame) -> DataFrame:
    """Files that a stream skipped for their header, with the number of rows that the training data lacks for it."""
    bad = skipped.where(F.col("reason") == "bad_header")
    rows = exports.groupBy("export_file").agg(F.count("*").alias("rows_skipped"))
    return bad.join(rows, "export_file", "left").select(
        "export_file", "reason", "missing", F.coalesce("rows_skipped", F.lit(0)).cast("long").alias("rows_skipped")
    )

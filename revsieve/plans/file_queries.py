"""Jobs that write: ingest, backlog drain, training datasets and report tables.

Each job writes under a fresh run folder of the session's shared folder and
returns what it reads back from storage, so the returned rows are the stored
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from revsieve.operators.labels import label_sentiment_script
from revsieve.plans import pipelines
from revsieve.plans import pipeline_queries as PQ
from revsieve.plans import report_queries as RQ
from revsieve.plans import row_queries as Q
from revsieve.plans.landing_queries import validate_landing_files as _validated
from revsieve.schema import PAYLOAD_COLUMNS
from revsieve.sources import csv_files, ingest
from revsieve.sources.tables import ingest_log, landing_files, review_exports
from revsieve.sources.workspace import new_run_folder


class Zones:
    """The folders of one pipeline run: raw zone, ingest log, transformed zone, output."""

    def __init__(self, root: str):
        self.root = root
        self.raw = f"{root}/raw"
        self.log = f"{root}/ingest_log"
        self.transformed = f"{root}/transformed"
        self.output = f"{root}/output"
        self.quarantine = f"{root}/quarantine"
        self.reports = f"{root}/reports"


def _zones(spark: SparkSession, tables_dir: str, name: str, with_log: bool = True) -> Zones:
    z = Zones(new_run_folder(spark, name))
    if with_log:
        ingest.init_ingest_log(spark, z.log, ingest_log(spark, tables_dir))
    return z


def _write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def ingest_latest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promote the newest not-yet-ingested export file to the raw zone and log the run."""
    z = _zones(spark, tables_dir, "ingest")
    return ingest.ingest_latest_export(
        spark, landing_files(spark, tables_dir), review_exports(spark, tables_dir), z.log, z.raw
    )


INGESTED_ROWS_SQL = """
WITH e AS (
  SELECT * FROM landing_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AND size_bytes > 0
    AND NOT EXISTS (SELECT 1 FROM ingest_log g WHERE g.file_name = landing_files.file_name
                    AND g.modified_at = landing_files.modified_at
                    AND upper(trim(g.status)) = 'SUCCEEDED')
), pick AS (SELECT file_path FROM e ORDER BY modified_at DESC, file_path LIMIT 1)
SELECT r.* FROM review_exports r JOIN pick ON r.export_file = pick.file_path
"""


def drain_landing_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every pending export file exactly once, in ingest order."""
    z = _zones(spark, tables_dir, "drain")
    return ingest.drain_landing_backlog(
        spark, landing_files(spark, tables_dir), review_exports(spark, tables_dir), z.log, z.raw
    )


DRAINED_FILES_SQL = """
WITH e AS (
  SELECT * FROM landing_files
  WHERE suffix(file_name, '.csv') AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_') AND size_bytes > 0
    AND NOT EXISTS (SELECT 1 FROM ingest_log g WHERE g.file_name = landing_files.file_name
                    AND g.modified_at = landing_files.modified_at
                    AND upper(trim(g.status)) = 'SUCCEEDED')
), c AS (SELECT export_file, count(*) AS n FROM review_exports GROUP BY export_file)
SELECT e.file_path, CAST(row_number() OVER (ORDER BY e.modified_at DESC, e.file_path) AS INTEGER) AS load_round,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded
FROM e LEFT JOIN c ON c.export_file = e.file_path
"""

TRAINING_PAIR_SCHEMA = StructType([StructField("review_content", StringType()), StructField("sentiment", StringType())])


def training_pairs_job(spark: SparkSession, tables_dir: str, single_file: bool = True) -> DataFrame:
    """Script entry point: ingest, clean the text, label from the rating, write text-and-label CSV."""
    z = _zones(spark, tables_dir, "training-pairs")
    rows = ingest.ingest_latest_export(
        spark, landing_files(spark, tables_dir), review_exports(spark, tables_dir), z.log, z.raw
    )
    return write_pairs(spark, rows, f"{z.output}/training_dataset.csv", single_file)


def write_pairs(spark: SparkSession, rows: DataFrame, path: str, single_file: bool) -> DataFrame:
    """Clean export rows the basic way, replace the text-and-label pairs at ``path`` and read them back."""
    pairs = label_sentiment_script(pipelines.clean_basic(rows)).select("review_content", "sentiment")
    csv_files.write_csv_dataset(pairs, path, single_file=single_file)
    return csv_files.read_csv_dataset(spark, path, TRAINING_PAIR_SCHEMA)


def _labelled_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(c, BooleanType() if c == "suspicious_review" else StringType()) for c in columns]
    )


def check_header(file: Row) -> None:
    """Fail with the names of the required columns that a file's header lacks."""
    pipelines.check_required_columns(csv_files.parse_header(file["header_line"] or ""))


def write_labelled(spark: SparkSession, rows: DataFrame, path: str, single_file: bool) -> DataFrame:
    """Clean and label export rows, replace the dataset at ``path`` and read it back."""
    labelled = pipelines.label_full(pipelines.clean_full(rows.select(*PAYLOAD_COLUMNS)))
    csv_files.write_csv_dataset(labelled, path, single_file=single_file)
    return csv_files.read_csv_dataset(spark, path, _labelled_schema(labelled.columns))


def labelled_reviews_job(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Flagship: ingest the newest export, full clean, label, overwrite the training dataset folder.

    The chosen file's header is checked first, also when the file has no rows; a
    missing column is an error naming it, and nothing is written or logged. The
    rows returned are the stored ones, with every column that survived cleaning.
    """
    z = _zones(spark, tables_dir, "labelled-reviews")
    rows = ingest.ingest_latest_export(
        spark, landing_files(spark, tables_dir), review_exports(spark, tables_dir), z.log, z.raw, check=check_header
    )
    return write_labelled(spark, rows, f"{z.output}/training_dataset", single_file)


EXPORT_ROW_SCHEMA = StructType(
    [
        StructField("export_file", StringType()),
        StructField("row_in_file", LongType()),
        StructField("review_content", StringType()),
        StructField("rating", StringType()),
    ]
)


def _training_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_exports(spark, tables_dir).select("export_file", "row_in_file", "review_content", "rating")


def write_training_dataset(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write export rows as a CSV training directory (replacing it) and read them back."""
    z = Zones(new_run_folder(spark, "write-training"))
    out = f"{z.output}/training_dataset"
    csv_files.write_csv_dataset(_training_input(spark, tables_dir), out, single_file=single_file)
    return csv_files.read_csv_dataset(spark, out, EXPORT_ROW_SCHEMA)


def write_transform_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the same result to the transformed zone and the output folder, computing it once.

    The output copy is made from the stored transformed-zone files, so the
    input plan runs once and both folders hold the same rows.
    """
    z = Zones(new_run_folder(spark, "transform-stage"))
    staged = f"{z.transformed}/training_dataset"
    csv_files.write_csv_dataset(_training_input(spark, tables_dir), staged)
    stored = csv_files.read_csv_dataset(spark, staged, EXPORT_ROW_SCHEMA)
    csv_files.write_csv_dataset(stored, f"{z.output}/training_dataset")
    return csv_files.read_csv_dataset(spark, staged, EXPORT_ROW_SCHEMA)


TRAINING_INPUT_SQL = "SELECT export_file, row_in_file, review_content, rating FROM review_exports"


def quarantine_format_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows failing the format rules, with their reasons, to a quarantine table."""
    z = Zones(new_run_folder(spark, "quarantine"))
    return _write_table(Q.quarantine_format_failures(spark, tables_dir), f"{z.quarantine}/format_failures")


def validate_landing_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every landing file and write the skipped ones with their reason to a quarantine list."""
    z = Zones(new_run_folder(spark, "validate"))
    checked = _validated(spark, tables_dir)
    _write_table(checked.where(~F.col("picked")), f"{z.quarantine}/skipped_files")
    return checked


def data_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the per-file quality counts and write them as a monitoring table."""
    z = Zones(new_run_folder(spark, "quality"))
    return _write_table(RQ.data_quality_report(spark, tables_dir), f"{z.reports}/data_quality")


def labelled_reviews_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every valid export file, writing one output folder per file."""
    z = Zones(new_run_folder(spark, "backfill"))
    labelled = PQ.labelled_reviews_backfill(spark, tables_dir)
    out = f"{z.output}/training_dataset"
    csv_files.write_csv_partitioned(labelled, out, "export_file")
    schema = _labelled_schema(pipelines.LABELLED_COLUMNS).add("export_file", StringType())
    back = csv_files.read_csv_dataset(spark, out, schema)
    return back.select(*PQ.LABELLED_BY_FILE_COLUMNS)

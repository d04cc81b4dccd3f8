"""The pipelines on real folders: each run takes the newest CSV file that still has to be done.

A call for one run logs which file it takes, stores the file's rows in the raw zone, writes
the training data and only then logs the file as done. So a call that fails on
the way, or is killed, loses nothing: the earlier output stays, and the next
call takes the same file. :func:`label_open_files` makes all runs that are due
in one pass over their files. The landing folder is only read.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revsieve.plans import pipelines
from revsieve.plans.file_queries import check_header, write_labelled, write_pairs
from revsieve.schema import PAYLOAD_COLUMNS
from revsieve.sources import csv_files, ingest, landing
from revsieve.sources.folders import StagedFolders

RUNS_SCHEMA = "run_id long, file_path string, status string, training_rows long, training_columns array<string>"
# Jobs that write files with different columns are short, so some run side by side.
WRITES_AT_ONCE = 4


def _open_files(spark: SparkSession, landing_dir: str, log_dir: str, attempts: int) -> DataFrame:
    """The export files without a finished run, newest first."""
    settled = ingest.settled_files(ingest.read_ingest_log(spark, log_dir), attempts)
    listing = landing.list_landing_folder(spark, landing_dir).join(settled, ["file_name", "modified_at"], "left_anti")
    return landing.eligible_files(listing).orderBy(*landing.newest_first())


def _newest_open_file(spark: SparkSession, landing_dir: str, log_dir: str, attempts: int) -> Row:
    """The newest export file without a finished run, with its header line."""
    newest = _open_files(spark, landing_dir, log_dir, attempts).head()
    if newest is None:
        raise FileNotFoundError(f"no export file left to ingest in {landing_dir}")
    first_line = spark.read.text(newest["file_path"]).head()
    return Row(**newest.asDict(), header_line=first_line[0] if first_line else "")


def _run(
    spark: SparkSession,
    folders: tuple[str, str, str],
    write: Callable[[DataFrame], DataFrame],
    check: Callable[[Row], None] | None,
    attempts: int,
) -> DataFrame:
    landing_dir, raw_dir, log_dir = folders
    ingest.init_ingest_log(spark, log_dir)
    file = _newest_open_file(spark, landing_dir, log_dir, attempts)
    run = ingest.LoggedRun(spark, log_dir, file)
    if check:
        try:
            check(file)
        except ValueError as error:
            run.rejected(error)
            raise
    try:
        named = spark.createDataFrame([(file["file_path"], file["header_line"])], "file_path string, header_line string")
        exports = csv_files.read_export_files(spark, named).withColumn("export_file", F.lit(file["file_path"]))
        rows = ingest.promote_file(spark, exports, file["file_path"], raw_dir)
        written = write(rows)
        number = written.count()
    except BaseException as error:
        run.stopped(error)
        raise
    run.succeeded(number)
    return written


def label_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    log_dir: str,
    output_dir: str,
    single_file: bool = False,
    attempts: int = 3,
) -> DataFrame:
    """Clean and label the newest open file and replace ``<output_dir>/training_dataset`` with the result.

    Raises ``FileNotFoundError`` when no file is open. A file whose header lacks
    required columns is an error naming them; it isn't taken again, and neither
    is one on which ``attempts`` runs failed. Every run is in the log, failed
    ones with their error.
    """
    write = lambda rows: write_labelled(spark, rows, f"{output_dir}/training_dataset", single_file)
    return _run(spark, (landing_dir, raw_dir, log_dir), write, check_header, attempts)


def _stage_labelled(
    spark: SparkSession, files: list[Row], raw_dir: str, staged: StagedFolders, single_file: bool
) -> dict[str, tuple[str | None, list[str], int]]:
    """Clean and label each file alone; for each its staged folder (None without rows), columns and number of rows."""
    listed = spark.createDataFrame([(f["file_path"], f["header_line"]) for f in files], "file_path string, header_line string")
    exports = csv_files.read_export_files(spark, listed)
    # The listing writes local paths with one slash, the reader with three.
    exports = exports.withColumn("export_file", F.regexp_replace("export_file", "^file:/+", "file:/"))
    raw = ingest.promote_files(spark, exports, raw_dir)
    rows_of = lambda paths: raw.where(F.col("export_file").isin(paths))
    alike: dict[tuple[str, ...], list[str]] = {}
    for r in pipelines.surviving_columns(rows_of([f["file_path"] for f in files])).collect():
        alike.setdefault(tuple(r["columns"]), []).append(r["export_file"])

    def write(item: tuple[int, tuple[tuple[str, ...], list[str]]]) -> list[str]:
        number, (columns, paths) = item
        labelled = pipelines.label_full(pipelines.clean_full_alike(rows_of(paths), list(columns)))
        csv_files.write_csv_partitioned(labelled, staged.path(f"labelled/columns={number}"), "export_file", single_file)
        return [c for c in labelled.columns if c != "export_file"]

    # A file without rows keeps all columns; its dataset has a header line only.
    none = pipelines.label_full(pipelines.clean_full(spark.createDataFrame([], csv_files.text_schema(PAYLOAD_COLUMNS))))
    csv_files.write_csv_dataset(none, staged.path("empty"), single_file=True)
    made = {f["file_path"]: (None, none.columns, 0) for f in files}
    if alike:
        with ThreadPool(WRITES_AT_ONCE) as pool:
            written = pool.map(inheritable_thread_target(spark)(write), enumerate(alike.items()))
        schema = csv_files.text_schema(["rating", "columns", "export_file"])
        stored = csv_files.read_csv_dataset(spark, staged.path("labelled"), schema)
        for r in stored.groupBy("columns", "export_file").count().collect():
            folder = staged.partition(f"labelled/columns={r['columns']}", "export_file", r["export_file"])
            made[r["export_file"]] = folder, written[int(r["columns"])], r["count"]
    return made


def _label_together(
    spark: SparkSession, files: list[Row], raw_dir: str, log_dir: str, output: str, single_file: bool, done: list[tuple]
) -> None:
    """A run for each file in their order, all written before the first one replaces the output; ``done`` gets those that ended."""
    started, errors = ingest.now(), {}
    for file in files:
        try:
            check_header(file)
        except ValueError as error:
            errors[file["file_path"]] = str(error)
    good = [f for f in files if f["file_path"] not in errors]
    runs, logged = [], []
    with StagedFolders(spark, output) as staged:
        made = _stage_labelled(spark, good, raw_dir, staged, single_file) if good else {}
        try:
            for file in files:
                path, rows, columns, error = file["file_path"], None, None, errors.get(file["file_path"])
                if error is None:
                    folder, columns, rows = made[path]
                    staged.switch(folder or "empty", copy=folder is None)
                status = landing.SUCCEEDED if error is None else landing.FAILED
                runs.append((path, status, rows, columns))
                logged.append((file["file_name"], file["modified_at"], started, ingest.now(), status, rows, error))
        finally:
            first = ingest.log_runs(spark, log_dir, logged)
            done += [(first + i, *run) for i, run in enumerate(runs[: len(logged)])]


def label_open_files(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    log_dir: str,
    output_dir: str,
    single_file: bool = False,
    attempts: int = 3,
) -> DataFrame:
    """Make all runs of :func:`label_landing_folder` that are due, until no file is open; one row per run.

    Each file is cleaned and labelled alone and logged as a run of its own,
    newest first, and each result replaces that of the run before, but the files
    are read, stored and written together. A file whose header lacks required
    columns is a failed run without rows. If anything else fails, the files are
    halved until the one at fault is found: those before it are done, its run is
    logged with the error, and the error is raised. Calls that are killed log
    nothing for the files they had not finished. Only the list of files and
    their header lines reach the driver.
    """
    ingest.init_ingest_log(spark, log_dir)
    files = _open_files(spark, landing_dir, log_dir, attempts).collect()
    headers = csv_files.header_lines(spark, [f["file_path"] for f in files])
    parts = [[Row(**f.asDict(), header_line=headers.get(f["file_path"], "")) for f in files]] if files else []
    runs = []
    while parts:
        part = parts.pop()
        try:
            _label_together(spark, part, raw_dir, log_dir, f"{output_dir}/training_dataset", single_file, runs)
        except Exception as error:
            done = {path for _, path, *_ in runs}
            part = [f for f in part if f["file_path"] not in done]
            if len(part) == 1:
                ingest.LoggedRun(spark, log_dir, part[0]).stopped(error)
                raise
            parts += [half for half in (part[len(part) // 2 :], part[: len(part) // 2]) if half]
    return spark.createDataFrame(runs, RUNS_SCHEMA)


def training_pairs_from_folder(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    log_dir: str,
    output_dir: str,
    single_file: bool = True,
    attempts: int = 3,
) -> DataFrame:
    """Text-and-label pairs of the newest open file, written to ``<output_dir>/training_dataset.csv``.

    Files are taken and logged as by :func:`label_landing_folder`; a column that
    a file lacks is NULL.
    """
    write = lambda rows: write_pairs(spark, rows, f"{output_dir}/training_dataset.csv", single_file)
    return _run(spark, (landing_dir, raw_dir, log_dir), write, None, attempts)

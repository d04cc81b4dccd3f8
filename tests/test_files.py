import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revsieve.plans import file_queries as FQ
from revsieve.plans import folder_runs
from revsieve.sources import ingest, landing
from revsieve.sources.tables import ingest_log, landing_files, review_exports
from tests import brute_pipeline as brute

# Values made up for the test: quotes, commas, newlines, outer spaces, non-ASCII, NULL vs empty.
ODD_VALUES = [("a", None), ("", "x"), (" b ", 'q"u,o\nte'), (None, ""), ("a\rb", "#x"), ('"', " "), ("\t", "é👍")]


def test_write_training_dataset_round_trip(spark, sf001):
    got = FQ.write_training_dataset(spark, sf001).collect()
    exp = review_exports(spark, sf001).select("export_file", "row_in_file", "review_content", "rating").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, exp), key=repr)


def test_ingest_rounds_follow_pending_order_then_fail(spark, sf0001, tmp_path):
    listing, exports = landing_files(spark, sf0001), review_exports(spark, sf0001)
    log_path, raw = str(tmp_path / "log"), str(tmp_path / "raw")
    history = ingest_log(spark, sf0001)
    ingest.init_ingest_log(spark, log_path, history)
    pending = landing.pending_files(listing, history).orderBy(*landing.newest_first()).collect()
    for f in pending:
        rows = ingest.ingest_latest_export(spark, listing, exports, log_path, raw)
        expected = exports.where(F.col("export_file") == f.file_path)
        assert sorted(map(tuple, rows.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    with pytest.raises(FileNotFoundError):
        ingest.ingest_latest_export(spark, listing, exports, log_path, raw)
    new_runs = ingest.read_ingest_log(spark, log_path).join(history.select("run_id"), "run_id", "left_anti")
    assert [r.file_name for r in new_runs.orderBy("run_id").collect()] == [f.file_name for f in pending]
    assert listing.count() == landing_files(spark, sf0001).count()


def test_drain_loads_each_file_once(spark, sf001, tmp_path):
    listing, exports = landing_files(spark, sf001), review_exports(spark, sf001)
    log_path, raw = str(tmp_path / "log"), str(tmp_path / "raw")
    ingest.init_ingest_log(spark, log_path, ingest_log(spark, sf001))
    first = ingest.drain_landing_backlog(spark, listing, exports, log_path, raw).collect()
    assert [r.load_round for r in sorted(first, key=lambda r: r.load_round)] == list(range(1, len(first) + 1))
    assert ingest.drain_landing_backlog(spark, listing, exports, log_path, raw).count() == 0
    raw_rows = ingest.read_raw_zone(spark, raw, ingest.raw_zone_schema(exports))
    for r in first:
        assert raw_rows.where(F.col("export_file") == r.file_path).count() == r.rows_loaded


def _labelled_brute(pdf):
    return Counter(tuple(sorted({**r, "sentiment": brute.label(r["rating"])}.items())) for r in brute.clean_full(pdf))


def _stored(df):
    return Counter(tuple(sorted(r.asDict().items())) for r in df.collect())


def _rows_pdf(spark, path, export_file):
    rows = review_exports(spark, path).where(F.col("export_file") == export_file)
    return rows.toPandas().astype(object).where(lambda d: d.notna(), None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labelled_reviews_job_equals_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    pending = landing.pending_files(landing_files(spark, path), ingest_log(spark, path)).orderBy(*landing.newest_first())
    expected = _labelled_brute(_rows_pdf(spark, path, pending.first()["file_path"]))
    assert _stored(FQ.labelled_reviews_job(spark, path)) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_training_pairs_job_equals_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    pending = landing.pending_files(landing_files(spark, path), ingest_log(spark, path)).orderBy(*landing.newest_first())
    rows = _rows_pdf(spark, path, pending.first()["file_path"]).to_dict("records")
    expected = Counter((r["review_content"], brute.script_label(r["rating"])) for r in brute.clean_basic(rows))
    assert expected
    assert Counter(map(tuple, FQ.training_pairs_job(spark, path).collect())) == expected


def test_a_file_that_always_fails_is_given_up(spark, tmp_path, monkeypatch):
    (tmp_path / "land").mkdir()
    (tmp_path / "land" / "a.csv").write_text("rating\n4\n")
    folders = [str(tmp_path / name) for name in ("land", "raw", "log", "out")]

    def broken(*_):
        raise OSError("no space left")

    monkeypatch.setattr(folder_runs, "write_pairs", broken)
    for _ in range(2):
        with pytest.raises(OSError, match="no space left"):
            folder_runs.training_pairs_from_folder(spark, *folders, attempts=2)
    with pytest.raises(FileNotFoundError):
        folder_runs.training_pairs_from_folder(spark, *folders, attempts=2)


def _land_made_up(folder, number, **cells):
    """A small made-up export file; lower numbers are newer."""
    row = dict.fromkeys(brute.PAYLOAD, f"p{number}") | {"discount_percentage": "9%", "rating": "4.5", "user_id": "U" * 30, "user_name": "Ann"} | cells
    folder.mkdir(exist_ok=True)
    (folder / f"f {number}.csv").write_text(",".join(row) + "\n" + (",".join(row.values()) + "\n") * 2)
    os.utime(folder / f"f {number}.csv", (1e9 - number, 1e9 - number))


def test_more_files_need_no_more_jobs(spark, tmp_path):
    jobs = {}
    for n in (2, 9):
        for number in range(n):
            _land_made_up(tmp_path / f"land{n}", number)
        spark.sparkContext.setJobGroup(f"files-{n}", "")
        folders = [str(tmp_path / f"{name}{n}") for name in ("land", "raw", "log", "out")]
        assert folder_runs.label_open_files(spark, *folders).count() == n
        jobs[n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"files-{n}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[9] <= jobs[2] + 3

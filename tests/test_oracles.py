"""Each job that has a DuckDB statement returns exactly the statement's rows."""

import math

import duckdb
import pytest

from revsieve.plans import file_queries as FQ
from revsieve.plans import landing_queries as LQ
from revsieve.plans import report_queries as RQ
from revsieve.plans import row_queries as Q

PAIRS = [
    (Q.filter_discount_format, Q.DISCOUNT_FORMAT_ROWS_SQL),
    (Q.filter_user_id_case, Q.USER_ID_CASE_ROWS_SQL),
    (Q.filter_user_id_length, Q.USER_ID_LENGTH_ROWS_SQL),
    (Q.filter_user_name_digits, Q.USER_NAME_DIGITS_ROWS_SQL),
    (Q.strip_non_ascii, Q.STRIPPED_EXPORTS_SQL),
    (Q.apply_format_rules, Q.FORMAT_PASSING_ROWS_SQL),
    (Q.quarantine_format_failures, Q.FORMAT_FAILURES_SQL),
    (Q.drop_blank_text, Q.NON_BLANK_TEXT_ROWS_SQL),
    (Q.drop_incomplete_rows, Q.COMPLETE_ROWS_SQL),
    (Q.flag_short_text, Q.SHORT_TEXT_FLAGS_SQL),
    (Q.flag_repetitive_text, Q.REPETITIVE_TEXT_FLAGS_SQL),
    (Q.flag_suspicious_space, Q.SUSPICIOUS_SPACE_FLAGS_SQL),
    (Q.flag_suspicious_whitespace, Q.SUSPICIOUS_WHITESPACE_FLAGS_SQL),
    (Q.label_sentiment_script, Q.SCRIPT_SENTIMENT_SQL),
    (Q.project_training_columns, Q.TRAINING_COLUMNS_SQL),
    (Q.split_tokens, Q.NAME_TOKENS_SQL),
    (Q.zip_explode_longest, Q.ZIP_LONGEST_SQL),
    (Q.zip_explode_shortest, Q.ZIP_SHORTEST_SQL),
    (Q.zip_explode_strict, Q.ZIP_STRICT_SQL),
    (Q.zip_explode_options, Q.ZIP_OPTIONS_SQL),
    (Q.dedup_rows, Q.DISTINCT_PAYLOAD_SQL),
    (RQ.null_profile, RQ.NULL_PROFILE_SQL),
    (RQ.non_ascii_report, RQ.NON_ASCII_REPORT_SQL),
    (RQ.html_noise_report, RQ.HTML_NOISE_SQL),
    (RQ.data_quality_report, RQ.DATA_QUALITY_SQL),
    (RQ.misaligned_rows_report, RQ.MISALIGNED_ROWS_SQL),
    (RQ.duplicate_row_report, RQ.DUPLICATE_GROUPS_SQL),
    (RQ.review_id_conflicts, RQ.REVIEW_ID_CONFLICTS_SQL),
    (RQ.drop_columns_with_nulls, RQ.SURVIVING_COLUMNS_SQL),
    (LQ.latest_export_file, LQ.LATEST_EXPORT_FILE_SQL),
    (LQ.validate_landing_files, LQ.VALIDATED_LANDING_FILES_SQL),
    (LQ.pending_ingest_files, LQ.PENDING_INGEST_FILES_SQL),
    (LQ.reconcile_ingest_log, LQ.RECONCILED_RUNS_SQL),
    (FQ.ingest_latest_export, FQ.INGESTED_ROWS_SQL),
    (FQ.drain_landing_backlog, FQ.DRAINED_FILES_SQL),
    (FQ.write_training_dataset, FQ.TRAINING_INPUT_SQL),
    (FQ.write_transform_stage, FQ.TRAINING_INPUT_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ["review_exports", "landing_files", "ingest_log"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_equals_statement(spark, tables, job, sql):
    path, con = tables
    rel = con.sql(sql)
    expected = rel.fetchall()
    df = job(spark, path)
    assert df.columns == rel.columns
    assert _rows(df.collect()) == _rows(expected)

"""Reports and profiles over all export rows (grouped aggregations)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.operators import filters, profiles, reshape, sketches
from revsieve.plans.row_queries import _TOKEN_LISTS_SQL
from revsieve.plans.sqlparts import FLOAT_LITERAL_RE_SQL, PAYLOAD_SQL, RATING_TRIMMED_SQL, WORD_RE_SQL, WS_CHARS_SQL
from revsieve.schema import PACKED_COLUMNS, PAYLOAD_COLUMNS
from revsieve.sources.tables import review_exports

KEY = ["export_file", "row_in_file"]


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank counts of every payload column."""
    return profiles.null_profile(review_exports(spark, tables_dir), PAYLOAD_COLUMNS)


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, {WS_CHARS_SQL}) = '') AS blanks FROM review_exports"
    for c in PAYLOAD_COLUMNS
)


def non_ascii_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells and code points the non-ASCII removal deletes, per payload column."""
    return profiles.non_ascii_profile(review_exports(spark, tables_dir), PAYLOAD_COLUMNS)


NON_ASCII_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE regexp_matches({c}, '[^\\x00-\\x7F]')) AS cells, "
    f"coalesce(sum(length({c}) - length(regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g'))), 0) AS chars_removed "
    "FROM review_exports"
    for c in PAYLOAD_COLUMNS
)


def html_noise_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: text cells with markup, link elements or web addresses."""
    return profiles.html_noise(review_exports(spark, tables_dir).select("export_file", "review_content"))


HTML_NOISE_SQL = """
SELECT export_file, count(*) AS cells,
  count(*) FILTER (WHERE regexp_matches(review_content, '<[^>\\n]*>')) AS markup_cells,
  count(*) FILTER (WHERE regexp_matches(review_content, '(?i)<a[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}>]')) AS link_cells,
  count(*) FILTER (WHERE regexp_matches(review_content, '(?i)https?://')) AS url_cells
FROM review_exports WHERE review_content IS NOT NULL GROUP BY export_file
"""


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows, duplicates and the problems each cleaning step acts on."""
    df = review_exports(spark, tables_dir).select("export_file", *PAYLOAD_COLUMNS)
    return profiles.quality_counts(df, PAYLOAD_COLUMNS)


_LEN_EQ = " AND ".join(f"len({c}) = len({PACKED_COLUMNS[0]})" for c in PACKED_COLUMNS[1:])

def _data_quality_sql() -> str:
    lists = ", ".join(
        f"len(list_filter(list_transform(string_split_regex(coalesce(e.{c}, ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '')) AS n_{c}"
        for c in PACKED_COLUMNS
    )
    eq = " AND ".join(f"n_{c} = n_{PACKED_COLUMNS[0]}" for c in PACKED_COLUMNS[1:])
    rt, fl = RATING_TRIMMED_SQL, FLOAT_LITERAL_RE_SQL
    return f"""
WITH e AS (SELECT * FROM review_exports),
f AS (
  SELECT e.export_file,
    coalesce(suffix(regexp_replace(discount_percentage, '[^\\x00-\\x7F]+', '', 'g'), '%')
             OR suffix(regexp_replace(discount_percentage, '[^\\x00-\\x7F]+', '', 'g'), '%' || chr(10)), false) AS ok_discount,
    coalesce(NOT regexp_matches(regexp_replace(user_id, '[^\\x00-\\x7F]+', '', 'g'), '[a-z]'), false) AS ok_case,
    coalesce(length(regexp_replace(user_id, '[^\\x00-\\x7F]+', '', 'g')) >= 29, false) AS ok_length,
    coalesce(NOT regexp_matches(regexp_replace(user_name, '[^\\x00-\\x7F]+', '', 'g'), '[0-9]'), false) AS ok_digits,
    review_content IS NULL OR trim(review_content, {WS_CHARS_SQL}) = '' AS blank,
    rating IS NULL OR NOT regexp_matches({rt}, {fl}) AS unparsed,
    {lists},
    CASE WHEN review_content IS NOT NULL THEN
      len(regexp_extract_all(review_content, {WORD_RE_SQL})) < 5
      OR len(list_distinct(regexp_extract_all(review_content, {WORD_RE_SQL}))) = 1 END AS suspicious
  FROM e
), d AS (
  SELECT export_file, count(*) AS n FROM (SELECT DISTINCT export_file, {PAYLOAD_SQL} FROM review_exports) GROUP BY export_file
)
SELECT f.export_file, count(*) AS rows, count(*) - any_value(d.n) AS duplicate_rows,
  count(*) FILTER (WHERE NOT ok_discount) AS fail_discount_format,
  count(*) FILTER (WHERE NOT ok_case) AS fail_user_id_case,
  count(*) FILTER (WHERE NOT ok_length) AS fail_user_id_length,
  count(*) FILTER (WHERE NOT ok_digits) AS fail_user_name_digits,
  count(*) FILTER (WHERE blank) AS blank_content,
  count(*) FILTER (WHERE unparsed) AS unparsed_rating,
  count(*) FILTER (WHERE NOT ({eq})) AS misaligned,
  count(*) FILTER (WHERE suspicious) AS suspicious
FROM f JOIN d USING (export_file) GROUP BY f.export_file
"""


DATA_QUALITY_SQL = _data_quality_sql()


def misaligned_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose five packed lists differ in length, with each length."""
    df = review_exports(spark, tables_dir).select(*KEY, *PACKED_COLUMNS)
    return profiles.misaligned_rows(df, KEY)


MISALIGNED_ROWS_SQL = _TOKEN_LISTS_SQL + " SELECT export_file, row_in_file, " + ", ".join(
    f"CAST(len({c}) AS INTEGER) AS n_{c}" for c in PACKED_COLUMNS
) + " FROM l WHERE NOT (" + _LEN_EQ + ")"


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows equal in all payload columns, within or across files."""
    df = review_exports(spark, tables_dir).select(*KEY, *PAYLOAD_COLUMNS)
    return profiles.duplicate_groups(df, PAYLOAD_COLUMNS)


DUPLICATE_GROUPS_SQL = f"""
SELECT min_by(export_file, (export_file, row_in_file)) AS export_file,
       min_by(row_in_file, (export_file, row_in_file)) AS row_in_file,
       any_value(product_id) AS product_id,
       count(*) AS copies, count(DISTINCT export_file) AS files
FROM review_exports GROUP BY ALL_PAYLOAD HAVING count(*) >= 2
""".replace("ALL_PAYLOAD", PAYLOAD_SQL)


def review_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids carried with more than one distinct text."""
    df = review_exports(spark, tables_dir).select("export_file", *PACKED_COLUMNS)
    unpacked = reshape.zip_explode(df, PACKED_COLUMNS, mode="longest")
    return profiles.review_id_conflicts(unpacked)


REVIEW_ID_CONFLICTS_SQL = _TOKEN_LISTS_SQL + """,
p AS (SELECT export_file, review_id AS ids, review_content AS texts,
             unnest(generate_series(1, greatest(len(user_id), len(user_name), len(review_id), len(review_title), len(review_content)))) AS i FROM l),
u AS (SELECT export_file, list_extract(ids, i) AS review_id, list_extract(texts, i) AS review_content FROM p)
SELECT review_id, count(DISTINCT review_content) AS versions, count(DISTINCT export_file) AS files
FROM u WHERE review_id IS NOT NULL AND review_content IS NOT NULL
GROUP BY review_id HAVING count(DISTINCT review_content) > 1
"""


def rating_label_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct rating text with its parse and both sentiment labels."""
    return profiles.rating_label_table(review_exports(spark, tables_dir).select("rating"))


def drop_columns_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the payload columns that hold no NULL (those that survive column dropping)."""
    df = review_exports(spark, tables_dir).select("export_file", *PAYLOAD_COLUMNS)
    return filters.columns_without_nulls(df, PAYLOAD_COLUMNS, ["export_file"])


SURVIVING_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT export_file, '{c}' AS column_name, {i + 1} AS position FROM review_exports "
    f"GROUP BY export_file HAVING count(*) FILTER (WHERE {c} IS NULL) = 0"
    for i, c in enumerate(PAYLOAD_COLUMNS)
)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per top-level category."""
    return sketches.approx_distinct_reviewers(review_exports(spark, tables_dir).select("category", "user_id"))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated rating quartiles per top-level category."""
    return sketches.approx_rating_quantiles(review_exports(spark, tables_dir).select("category", "rating"))


def frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least one percent of all export rows."""
    return sketches.frequent_products(review_exports(spark, tables_dir).select("product_id"))

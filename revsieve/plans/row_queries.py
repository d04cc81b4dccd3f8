"""Per-row jobs over the review export table: filters, cleaning, flags, labels.

None of these shuffles: each is a scan followed by one projection/filter stage,
so they scale linearly with the table and keep whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.functions import rating as R
from revsieve.functions import text as T
from revsieve.functions import tokens as K
from revsieve.operators import filters, flags, labels, reshape
from revsieve.plans.sqlparts import PAYLOAD_SQL, WORD_RE_SQL, WS_CHARS_SQL
from revsieve.schema import PACKED_COLUMNS, PAYLOAD_COLUMNS
from revsieve.sources.tables import review_exports

KEY = ["export_file", "row_in_file"]


# --- format rules ---------------------------------------------------------

def filter_discount_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose discount ends with '%' (or '%' and one final line feed)."""
    return filters.filter_discount_format(review_exports(spark, tables_dir)).select(*KEY, "discount_percentage")


DISCOUNT_FORMAT_ROWS_SQL = """
SELECT export_file, row_in_file, discount_percentage FROM review_exports
WHERE suffix(discount_percentage, '%') OR suffix(discount_percentage, '%' || chr(10))
"""


def filter_user_id_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose packed reviewer ids hold no lower-case ASCII letter."""
    return filters.filter_user_id_case(review_exports(spark, tables_dir)).select(*KEY, "user_id")


USER_ID_CASE_ROWS_SQL = """
SELECT export_file, row_in_file, user_id FROM review_exports
WHERE NOT regexp_matches(user_id, '[a-z]')
"""


def filter_user_id_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose packed reviewer-id cell has at least 29 characters."""
    return filters.filter_user_id_length(review_exports(spark, tables_dir)).select(*KEY, "user_id")


USER_ID_LENGTH_ROWS_SQL = """
SELECT export_file, row_in_file, user_id FROM review_exports WHERE length(user_id) >= 29
"""


def filter_user_name_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose packed reviewer names hold no ASCII digit."""
    return filters.filter_user_name_digits(review_exports(spark, tables_dir)).select(*KEY, "user_name")


USER_NAME_DIGITS_ROWS_SQL = """
SELECT export_file, row_in_file, user_name FROM review_exports
WHERE NOT regexp_matches(user_name, '[0-9]')
"""


def strip_non_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload column with its non-ASCII characters deleted."""
    df = review_exports(spark, tables_dir).select(*KEY, *PAYLOAD_COLUMNS)
    return filters.strip_non_ascii_columns(df, PAYLOAD_COLUMNS)


STRIPPED_EXPORTS_SQL = "SELECT export_file, row_in_file, " + ", ".join(
    f"regexp_replace({c}, '[^\\x00-\\x7F]+', '', 'g') AS {c}" for c in PAYLOAD_COLUMNS
) + " FROM review_exports"


FORMAT_RULE_COLUMNS = ["discount_percentage", "user_id", "user_name", "rating", "review_content"]


def apply_format_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip non-ASCII, then keep rows passing all four format rules."""
    df = review_exports(spark, tables_dir).select(*KEY, *FORMAT_RULE_COLUMNS)
    return filters.apply_format_rules(df, PAYLOAD_COLUMNS).select(*KEY, *FORMAT_RULE_COLUMNS)


_STRIPPED_RULE_INPUT_SQL = """
WITH s AS (
  SELECT export_file, row_in_file,
         regexp_replace(discount_percentage, '[^\\x00-\\x7F]+', '', 'g') AS discount_percentage,
         regexp_replace(user_id, '[^\\x00-\\x7F]+', '', 'g') AS user_id,
         regexp_replace(user_name, '[^\\x00-\\x7F]+', '', 'g') AS user_name,
         regexp_replace(rating, '[^\\x00-\\x7F]+', '', 'g') AS rating,
         regexp_replace(review_content, '[^\\x00-\\x7F]+', '', 'g') AS review_content,
         review_exports.discount_percentage AS raw_discount,
         review_exports.user_id AS raw_user_id,
         review_exports.user_name AS raw_user_name
  FROM review_exports
), r AS (
  SELECT *,
    coalesce(suffix(discount_percentage, '%') OR suffix(discount_percentage, '%' || chr(10)), false) AS ok_discount,
    coalesce(NOT regexp_matches(user_id, '[a-z]'), false) AS ok_case,
    coalesce(length(user_id) >= 29, false) AS ok_length,
    coalesce(NOT regexp_matches(user_name, '[0-9]'), false) AS ok_digits
  FROM s
)
"""

FORMAT_PASSING_ROWS_SQL = _STRIPPED_RULE_INPUT_SQL + """
SELECT export_file, row_in_file, discount_percentage, user_id, user_name, rating, review_content
FROM r WHERE ok_discount AND ok_case AND ok_length AND ok_digits
"""


def quarantine_format_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing at least one format rule, with every rule they fail (raw values kept)."""
    df = review_exports(spark, tables_dir)
    failed = filters.failed_format_rules(
        T.strip_non_ascii("discount_percentage"), T.strip_non_ascii("user_id"), T.strip_non_ascii("user_name")
    )
    return (
        df.select(*KEY, failed.alias("failed_rules"), "discount_percentage", "user_id", "user_name")
        .where(F.size("failed_rules") > 0)
    )


FORMAT_FAILURES_SQL = _STRIPPED_RULE_INPUT_SQL + """
SELECT export_file, row_in_file,
  list_filter([CASE WHEN NOT ok_discount THEN 'discount_format' END,
               CASE WHEN NOT ok_case THEN 'user_id_case' END,
               CASE WHEN NOT ok_length THEN 'user_id_length' END,
               CASE WHEN NOT ok_digits THEN 'user_name_digits' END], lambda x: x IS NOT NULL) AS failed_rules,
  raw_discount AS discount_percentage, raw_user_id AS user_id, raw_user_name AS user_name
FROM r WHERE NOT (ok_discount AND ok_case AND ok_length AND ok_digits)
"""


# --- NULL and blank handling ---------------------------------------------

def drop_null_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned review text, rows whose cleaned text is NULL dropped."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return filters.drop_null_text(df)


def drop_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose review text is not NULL, empty or whitespace only."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return filters.drop_blank_text(df)


NON_BLANK_TEXT_ROWS_SQL = f"""
SELECT export_file, row_in_file, review_content FROM review_exports
WHERE trim(review_content, {WS_CHARS_SQL}) <> ''
"""


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with no NULL in any column."""
    return filters.drop_incomplete_rows(review_exports(spark, tables_dir))


COMPLETE_ROWS_SQL = "SELECT * FROM review_exports WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in ["export_file", "file_modified", "row_in_file", *PAYLOAD_COLUMNS]
)


# --- text cleaning --------------------------------------------------------

def html_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text with markup removed, link text kept, pieces glued together."""
    return review_exports(spark, tables_dir).select(*KEY, T.html_to_text("review_content").alias("text"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script cleaning of the review text (blank gives NULL)."""
    return review_exports(spark, tables_dir).select(*KEY, T.clean_text("review_content").alias("text"))


def html_to_text_no_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook HTML cleaning: links removed with their text, pieces joined by a space."""
    return review_exports(spark, tables_dir).select(*KEY, T.html_to_text_no_links("review_content").alias("text"))


def clean_text_if_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook cleaning of titles and texts: HTML cleaning only where a tag is seen."""
    return review_exports(spark, tables_dir).select(
        *KEY,
        T.clean_text_if_html("review_title").alias("review_title"),
        T.clean_text_if_html("review_content").alias("review_content"),
    )


def normalize_case_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer names stripped of outer whitespace and lower-cased."""
    return review_exports(spark, tables_dir).select(*KEY, T.normalize_case_trim("user_name").alias("user_name"))


# --- flags ------------------------------------------------------------------

def flag_short_text(spark: SparkSession, tables_dir: str, min_words: int = 5) -> DataFrame:
    """Word count of each review text cell and whether it is below ``min_words``."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return flags.flag_short_text(df, min_words=min_words).select(*KEY, "word_count", "short")


SHORT_TEXT_FLAGS_SQL = f"""
SELECT export_file, row_in_file, CAST(n AS INTEGER) AS word_count, n < 5 AS short
FROM (SELECT export_file, row_in_file,
             len(regexp_extract_all(review_content, {WORD_RE_SQL})) AS n FROM review_exports)
"""


def flag_repetitive_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct word count of each review text cell and whether it is exactly one."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return flags.flag_repetitive_text(df).select(*KEY, "distinct_words", "repetitive")


REPETITIVE_TEXT_FLAGS_SQL = f"""
SELECT export_file, row_in_file, CAST(n AS INTEGER) AS distinct_words, n = 1 AS repetitive
FROM (SELECT export_file, row_in_file,
             len(list_distinct(regexp_extract_all(review_content, {WORD_RE_SQL}))) AS n FROM review_exports)
"""


def flag_suspicious_space(spark: SparkSession, tables_dir: str, min_words: int = 5) -> DataFrame:
    """Script suspicious flag (tokens split on single spaces)."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return flags.flag_suspicious_space(df, min_words=min_words).select(*KEY, "suspicious_review")


SUSPICIOUS_SPACE_FLAGS_SQL = """
SELECT export_file, row_in_file,
  CASE WHEN review_content IS NOT NULL THEN
    len(string_split(review_content, ' ')) < 5 OR len(list_distinct(string_split(review_content, ' '))) = 1
  END AS suspicious_review
FROM review_exports
"""


def flag_suspicious_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook suspicious flag (words split on whitespace runs)."""
    df = review_exports(spark, tables_dir).select(*KEY, "review_content")
    return flags.flag_suspicious_whitespace(df).select(*KEY, "suspicious_review")


SUSPICIOUS_WHITESPACE_FLAGS_SQL = f"""
SELECT export_file, row_in_file,
  CASE WHEN review_content IS NOT NULL THEN
    len(regexp_extract_all(review_content, {WORD_RE_SQL})) < 5
    OR len(list_distinct(regexp_extract_all(review_content, {WORD_RE_SQL}))) = 1
  END AS suspicious_review
FROM review_exports
"""


# --- ratings and labels ----------------------------------------------------

def parse_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating text and its tolerant numeric parse."""
    return review_exports(spark, tables_dir).select(*KEY, "rating", R.parse_rating("rating").alias("rating_value"))


def label_sentiment_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script sentiment label of every row (NaN is neutral)."""
    df = review_exports(spark, tables_dir).select(*KEY, "rating")
    return labels.label_sentiment_script(df)


_SCRIPT_VALUE_SQL = f"""
CASE WHEN regexp_matches(trim(rating, {WS_CHARS_SQL}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       OR regexp_matches(lower(trim(rating, {WS_CHARS_SQL})), '^[+-]?(inf|infinity)$')
     THEN TRY_CAST(trim(rating, {WS_CHARS_SQL}) AS DOUBLE) END
"""
_SCRIPT_LABEL_SQL = f"""
CASE WHEN ({_SCRIPT_VALUE_SQL}) >= 4 THEN 'positive'
     WHEN ({_SCRIPT_VALUE_SQL}) <= 2 THEN 'negative' ELSE 'neutral' END
"""

SCRIPT_SENTIMENT_SQL = f"SELECT export_file, row_in_file, rating, {_SCRIPT_LABEL_SQL} AS sentiment FROM review_exports"


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook sentiment label of every row (NaN is positive), other columns kept."""
    df = review_exports(spark, tables_dir).select(*KEY, "rating", "review_content")
    return labels.label_sentiment(df)


def project_training_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text and its script sentiment label, nothing else."""
    return labels.project_training_columns(review_exports(spark, tables_dir).select("review_content", "rating"))


TRAINING_COLUMNS_SQL = f"SELECT review_content, {_SCRIPT_LABEL_SQL} AS sentiment FROM review_exports"


# --- packed lists -----------------------------------------------------------

def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer names of each row as a list (spaces trimmed, empty names dropped)."""
    return review_exports(spark, tables_dir).select(*KEY, K.packed_names("user_name").alias("tokens"))


NAME_TOKENS_SQL = """
SELECT export_file, row_in_file,
  list_filter(list_transform(string_split_regex(coalesce(user_name, ''), ','), lambda x: trim(x, ' ')),
              lambda x: x <> '') AS tokens
FROM review_exports
"""


def _zip(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    df = review_exports(spark, tables_dir).select(*KEY, *PACKED_COLUMNS)
    return reshape.zip_explode(df, PACKED_COLUMNS, mode=mode, position_col="pos")


def zip_explode_longest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review position up to the longest list, NULL-padded."""
    return _zip(spark, tables_dir, "longest")


def zip_explode_shortest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review position that every list has."""
    return _zip(spark, tables_dir, "shortest")


def zip_explode_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose five lists have equal lengths, one row per position."""
    return _zip(spark, tables_dir, "strict")


_TOKEN_LISTS_SQL = "WITH l AS (SELECT export_file, row_in_file, " + ", ".join(
    f"list_filter(list_transform(string_split_regex(coalesce({c}, ''), ','), lambda x: trim(x, ' ')), "
    f"lambda x: x <> '') AS {c}"
    for c in PACKED_COLUMNS
) + " FROM review_exports)"


def _zip_sql(where: str, upto: str) -> str:
    cols = ", ".join(f"list_extract({c}, pos) AS {c}" for c in PACKED_COLUMNS)
    return (
        _TOKEN_LISTS_SQL
        + f", p AS (SELECT *, unnest(generate_series(1, {upto})) AS pos FROM l {where})"
        + f" SELECT export_file, row_in_file, CAST(pos AS INTEGER) AS pos, {cols} FROM p"
    )


_LENS = [f"len({c})" for c in PACKED_COLUMNS]
ZIP_LONGEST_SQL = _zip_sql("", "greatest(" + ", ".join(_LENS) + ")")
ZIP_SHORTEST_SQL = _zip_sql("", "least(" + ", ".join(_LENS) + ")")
ZIP_STRICT_SQL = _zip_sql("WHERE " + " AND ".join(f"{x} = {_LENS[0]}" for x in _LENS[1:]), _LENS[0])


def zip_explode_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids and titles unpacked (per-column separators, shortest mode), only those two columns."""
    df = review_exports(spark, tables_dir)
    return reshape.zip_explode(
        df, ["review_id", "review_title"], sep={"review_id": ","}, mode="shortest", keep_other_cols=False
    )


ZIP_OPTIONS_SQL = """
WITH l AS (SELECT
  list_filter(list_transform(string_split_regex(coalesce(review_id, ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS a,
  list_filter(list_transform(string_split_regex(coalesce(review_title, ''), ','), lambda x: trim(x, ' ')), lambda x: x <> '') AS b
  FROM review_exports), p AS (SELECT a, b, unnest(generate_series(1, least(len(a), len(b)))) AS i FROM l)
SELECT list_extract(a, i) AS review_id, list_extract(b, i) AS review_title FROM p
"""


# --- whole-row operators ----------------------------------------------------

def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct combination of the 17 payload columns once."""
    return review_exports(spark, tables_dir).select(*PAYLOAD_COLUMNS).distinct()


DISTINCT_PAYLOAD_SQL = f"SELECT DISTINCT {PAYLOAD_SQL} FROM review_exports"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of export rows for a quick look (which rows is not defined)."""
    return review_exports(spark, tables_dir).select(*KEY, "product_id", "rating", "review_content").limit(n)

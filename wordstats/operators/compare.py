"""Multiset comparison of two tables.

Rows are compared as tuples of exact values with null equal to null, and
duplicates count. Both inputs are tagged and unioned, then one aggregation
over all columns counts the copies on each side: one shuffle, with partial
aggregation collapsing repeated rows before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstats.functions.numbers import parse_score
from wordstats.sources.reports import REPORT_COLUMNS


def copies_per_row(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each distinct tuple over ``columns``: its copies in ``a`` and in ``b``."""
    left = a.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b"))
    right = b.select(*columns, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    return left.unionByName(right).groupBy(*columns).agg(
        F.sum("_a").cast("bigint").alias("copies_a"), F.sum("_b").cast("bigint").alias("copies_b")
    )


def rows_only_in(a: DataFrame, b: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """The surplus copies that make the tables differ.

    One row per differing tuple: ``side`` is ``left`` when ``a`` holds more
    copies and ``right`` when ``b`` does, ``copies`` is the surplus.
    """
    counted = copies_per_row(a, b, columns).where(F.col("copies_a") != F.col("copies_b"))
    surplus = F.col("copies_a") - F.col("copies_b")
    return counted.select(
        F.when(surplus > 0, "left").otherwise("right").alias("side"),
        *columns,
        F.abs(surplus).alias("copies"),
    )


def compare_tables(
    a: DataFrame, b: DataFrame, columns: Sequence[str] = REPORT_COLUMNS, with_row_counts: bool = False
) -> DataFrame:
    """One row: only_left, only_right (surplus copies per side) and identical.

    With ``with_row_counts`` it also gives rows_left and rows_right, the row
    counts of both inputs, from the same aggregation.
    """
    counted = copies_per_row(a, b, columns)
    surplus = F.col("copies_a") - F.col("copies_b")

    def total(col) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")

    totals = counted.agg(
        total(F.greatest(surplus, F.lit(0))).alias("only_left"),
        total(F.greatest(-surplus, F.lit(0))).alias("only_right"),
        total(F.col("copies_a")).alias("rows_left"),
        total(F.col("copies_b")).alias("rows_right"),
    )
    totals = totals.withColumn("identical", (F.col("only_left") == 0) & (F.col("only_right") == 0))
    if with_row_counts:
        return totals
    return totals.select("only_left", "only_right", "identical")


def report_diff_groups(a: DataFrame, b: DataFrame, group: Sequence[str] = ("year", "subreddit")) -> DataFrame:
    """Per group with any difference: surplus copies on each side (either may be 0)."""
    diffs = rows_only_in(a, b)
    return diffs.groupBy(*group).agg(
        F.sum(F.when(F.col("side") == "left", F.col("copies")).otherwise(0)).cast("bigint").alias("only_left"),
        F.sum(F.when(F.col("side") == "right", F.col("copies")).otherwise(0)).cast("bigint").alias("only_right"),
    )


# Report columns compared as integers and as doubles when comparing by value.
INTEGER_COLUMNS = ("year", "comments", "occurrences", "total_tokens", "rank")
DOUBLE_COLUMNS = ("avg_score", "relative_frequency")


def integer_value(col: str) -> Column:
    """Canonical text of an integer field; a field that does not parse keeps its text."""
    parsed = F.trim(F.col(col)).try_cast("bigint")
    return F.when(parsed.isNotNull(), F.concat(F.lit("i:"), parsed.cast("string"))).otherwise(
        F.concat(F.lit("s:"), F.col(col))
    )


def double_value(col: str, digits: int = 12) -> Column:
    """Canonical text of a double rounded to ``digits`` significant digits (NaN equals NaN)."""
    parsed = parse_score(col)
    rounded = F.format_string("%." + str(digits - 1) + "e", parsed + F.lit(0.0))  # -0.0 equals 0.0
    return F.when(parsed.isNotNull(), F.concat(F.lit("d:"), rounded)).otherwise(F.concat(F.lit("s:"), F.col(col)))


def report_values(report: DataFrame, digits: int = 12) -> DataFrame:
    """A stored report with numbers replaced by canonical text of their values."""
    def value(col: str) -> Column:
        if col in INTEGER_COLUMNS:
            return integer_value(col).alias(col)
        if col in DOUBLE_COLUMNS:
            return double_value(col, digits).alias(col)
        return F.col(col)

    return report.select(*[value(c) for c in REPORT_COLUMNS])


def compare_reports_by_value(a: DataFrame, b: DataFrame, digits: int = 12) -> DataFrame:
    """compare_tables over values: number formatting and float noise are not differences."""
    return compare_tables(report_values(a, digits), report_values(b, digits))


# DuckDB statements of the comparisons over ``report_left`` and ``report_right`` views, for tests.
_COPIES_SQL = """WITH a AS (
  SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank FROM report_left
), b AS (
  SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank FROM report_right
), copies AS (
  SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank,
         CAST(sum(ca) AS BIGINT) AS copies_a, CAST(sum(cb) AS BIGINT) AS copies_b
  FROM (SELECT *, 1 AS ca, 0 AS cb FROM a UNION ALL SELECT *, 0 AS ca, 1 AS cb FROM b)
  GROUP BY year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank
)
"""

COMPARE_REPORTS_SQL = (
    _COPIES_SQL
    + """SELECT CAST(coalesce(sum(greatest(copies_a - copies_b, 0)), 0) AS BIGINT) AS only_left,
       CAST(coalesce(sum(greatest(copies_b - copies_a, 0)), 0) AS BIGINT) AS only_right,
       coalesce(sum(greatest(copies_a - copies_b, 0)), 0) = 0
         AND coalesce(sum(greatest(copies_b - copies_a, 0)), 0) = 0 AS identical
FROM copies"""
)

ROWS_ONLY_IN_SQL = (
    _COPIES_SQL
    + """SELECT CASE WHEN copies_a > copies_b THEN 'left' ELSE 'right' END AS side,
       year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank,
       abs(copies_a - copies_b) AS copies
FROM copies WHERE copies_a <> copies_b"""
)

REPORT_DIFF_GROUPS_SQL = (
    "SELECT year, subreddit,"
    " CAST(sum(CASE WHEN side = 'left' THEN copies ELSE 0 END) AS BIGINT) AS only_left,"
    " CAST(sum(CASE WHEN side = 'right' THEN copies ELSE 0 END) AS BIGINT) AS only_right"
    " FROM (" + ROWS_ONLY_IN_SQL + ") GROUP BY year, subreddit"
)

READ_STORED_REPORT_SQL = (
    "SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank"
    " FROM report_right"
)

# Values compared by compare_reports_by_value: integers after trimming spaces,
# doubles (Java number grammar) rounded to 12 significant digits, other text as is.
_INT_SQL = "CASE WHEN TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL THEN 'i:' || CAST(TRY_CAST(trim({c}) AS BIGINT) AS VARCHAR) ELSE 's:' || {c} END"
_DOUBLE_SQL = (
    r"CASE WHEN regexp_full_match(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
    r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
    r"THEN 'd:' || printf('%.11e', TRY_CAST(regexp_replace(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)) "
    r"ELSE 's:' || {c} END"
)


def _value_columns_sql(table: str) -> str:
    cols = []
    for c in REPORT_COLUMNS:
        if c in INTEGER_COLUMNS:
            cols.append(_INT_SQL.format(c=c) + f" AS {c}")
        elif c in DOUBLE_COLUMNS:
            cols.append(_DOUBLE_SQL.format(c=c) + f" AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {table}"


COMPARE_REPORTS_BY_VALUE_SQL = COMPARE_REPORTS_SQL.replace(
    "SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank FROM report_left",
    _value_columns_sql("report_left"),
).replace(
    "SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens, relative_frequency, rank FROM report_right",
    _value_columns_sql("report_right"),
)

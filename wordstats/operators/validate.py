"""Invariant checks for a stored top-words report.

A correct report keeps, within each (year, subreddit) group: one copy of
each row, one set of group measures, relative_frequency equal to
occurrences / total_tokens, ranks exactly 1..k, and rows in rank order by
occurrences descending then word ascending. :func:`validate_stored_report`
counts, per group and rule, the rows that break each invariant. Groups are
report groups (at most top_n rows), so every window here is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.functions.numbers import parse_score
from wordstats.sources.reports import REPORT_COLUMNS
from wordstats.storage import materialize

INTEGER_FIELDS = ("year", "comments", "occurrences", "total_tokens", "rank")
DOUBLE_FIELDS = ("avg_score", "relative_frequency")
GROUP = ("year", "subreddit")
RULES = ("unparsable", "duplicate", "bad_frequency", "mixed_group", "bad_ranks", "bad_order")


def _integer(col: str) -> Column:
    text = F.col(col)
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def validate_stored_report(report: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """One row per (year, subreddit, rule) with rows > 0 breaking the rule."""
    text = report.select(*REPORT_COLUMNS)
    parsed = text.select(
        *REPORT_COLUMNS,
        *[_integer(c).alias(f"_{c}") for c in INTEGER_FIELDS],
        *[parse_score(c).alias(f"_{c}") for c in DOUBLE_FIELDS],
    )
    parsable = F.lit(True)
    for c in REPORT_COLUMNS:
        parsable = parsable & F.col(c).isNotNull()
    for c in (*INTEGER_FIELDS, *DOUBLE_FIELDS):
        parsable = parsable & F.col(f"_{c}").isNotNull()

    copies = parsed.groupBy(*parsed.columns).agg(F.count("*").alias("_copies"))
    # Six rule branches read the distinct rows; they are computed once.
    copies = materialize(copies.withColumn("_parsable", parsable))

    unparsable = copies.where(~F.col("_parsable")).groupBy(*GROUP).agg(F.sum("_copies").alias("rows"))
    duplicate = copies.groupBy(*GROUP).agg(F.sum(F.col("_copies") - 1).alias("rows"))

    good = copies.where(F.col("_parsable"))
    expected = F.try_divide("_occurrences", "_total_tokens")  # null without tokens, when no frequency is right
    off = F.coalesce(F.abs(F.col("_relative_frequency") - expected) > F.lit(tolerance) * F.abs(expected), F.lit(True))
    bad_frequency = good.groupBy(*GROUP).agg(F.count(F.when(off, 1)).alias("rows"))

    triples = good.groupBy(*GROUP, "comments", "avg_score", "total_tokens").agg(F.count("*").alias("_n"))
    by_popularity = Window.partitionBy(*GROUP).orderBy(
        F.col("_n").desc(), F.col("comments"), F.col("avg_score"), F.col("total_tokens")
    )
    mixed_group = (
        triples.withColumn("_pos", F.row_number().over(by_popularity))
        .groupBy(*GROUP)
        .agg(F.sum(F.when(F.col("_pos") > 1, F.col("_n")).otherwise(0)).alias("rows"))
    )

    ranks = good.groupBy(*GROUP).agg(
        F.count("*").alias("_k"),
        F.min("_rank").alias("_lo"),
        F.max("_rank").alias("_hi"),
        F.countDistinct("_rank").alias("_distinct"),
    )
    exact = (F.col("_lo") == 1) & (F.col("_hi") == F.col("_k")) & (F.col("_distinct") == F.col("_k"))
    bad_ranks = ranks.select(*GROUP, F.when(exact, 0).otherwise(F.col("_k")).alias("rows"))

    in_rank_order = Window.partitionBy(*GROUP).orderBy("_rank", "word")
    ordered = good.select(
        *GROUP,
        "_occurrences",
        "word",
        F.lag("_occurrences").over(in_rank_order).alias("_prev_occ"),
        F.lag("word").over(in_rank_order).alias("_prev_word"),
    )
    broken = (F.col("_occurrences") > F.col("_prev_occ")) | (
        (F.col("_occurrences") == F.col("_prev_occ")) & (F.col("word") <= F.col("_prev_word"))
    )
    bad_order = ordered.where(F.col("_prev_occ").isNotNull()).groupBy(*GROUP).agg(
        F.count(F.when(broken, 1)).alias("rows")
    )

    parts = {
        "unparsable": unparsable,
        "duplicate": duplicate,
        "bad_frequency": bad_frequency,
        "mixed_group": mixed_group,
        "bad_ranks": bad_ranks,
        "bad_order": bad_order,
    }
    tagged = None
    for rule, part in parts.items():
        rows = part.select(*GROUP, F.lit(rule).alias("rule"), F.col("rows").cast("bigint").alias("rows"))
        tagged = rows if tagged is None else tagged.unionByName(rows)
    return tagged.where(F.col("rows") > 0)


# DuckDB statement of the same checks over a ``report_left`` view, for tests.
_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS BIGINT) END AS _{c}"
_DBL = (
    r"CASE WHEN regexp_full_match(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), "
    r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)') "
    r"THEN TRY_CAST(regexp_replace(regexp_replace({c}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE) END AS _{c}"
)
_COLS = ", ".join(REPORT_COLUMNS)
_PARSABLE = " AND ".join([f"{c} IS NOT NULL" for c in REPORT_COLUMNS] + [f"_{c} IS NOT NULL" for c in (*INTEGER_FIELDS, *DOUBLE_FIELDS)])

VALIDATE_STORED_REPORT_SQL = (
    "WITH parsed AS (SELECT "
    + _COLS
    + ", "
    + ", ".join([_INT.format(c=c) for c in INTEGER_FIELDS] + [_DBL.format(c=c) for c in DOUBLE_FIELDS])
    + " FROM report_left), copies AS (SELECT *, count(*) AS _copies FROM parsed GROUP BY ALL), flagged AS (SELECT *, "
    + _PARSABLE
    + """ AS _parsable FROM copies),
good AS (SELECT * FROM flagged WHERE _parsable),
triples AS (
  SELECT year, subreddit, comments, avg_score, total_tokens, count(*) AS n,
         row_number() OVER (PARTITION BY year, subreddit ORDER BY count(*) DESC, comments, avg_score, total_tokens) AS pos
  FROM good GROUP BY year, subreddit, comments, avg_score, total_tokens
),
ranks AS (
  SELECT year, subreddit, count(*) AS k, min(_rank) AS lo, max(_rank) AS hi, count(DISTINCT _rank) AS d
  FROM good GROUP BY year, subreddit
),
ordered AS (
  SELECT year, subreddit, _occurrences AS occ, word,
         lag(_occurrences) OVER (PARTITION BY year, subreddit ORDER BY _rank, word) AS prev_occ,
         lag(word) OVER (PARTITION BY year, subreddit ORDER BY _rank, word) AS prev_word
  FROM good
),
rules AS (
  SELECT year, subreddit, 'unparsable' AS rule, sum(_copies) AS rows FROM flagged WHERE NOT _parsable GROUP BY year, subreddit
  UNION ALL SELECT year, subreddit, 'duplicate', sum(_copies - 1) FROM flagged GROUP BY year, subreddit
  UNION ALL SELECT year, subreddit, 'bad_frequency',
    count(*) FILTER (WHERE abs(_relative_frequency - _occurrences / _total_tokens) > 1e-12 * abs(_occurrences / _total_tokens))
    FROM good GROUP BY year, subreddit
  UNION ALL SELECT year, subreddit, 'mixed_group', sum(CASE WHEN pos > 1 THEN n ELSE 0 END) FROM triples GROUP BY year, subreddit
  UNION ALL SELECT year, subreddit, 'bad_ranks', CASE WHEN lo = 1 AND hi = k AND d = k THEN 0 ELSE k END FROM ranks
  UNION ALL SELECT year, subreddit, 'bad_order',
    count(*) FILTER (WHERE occ > prev_occ OR (occ = prev_occ AND word <= prev_word))
    FROM ordered WHERE prev_occ IS NOT NULL GROUP BY year, subreddit
)
SELECT year, subreddit, rule, CAST(rows AS BIGINT) AS rows FROM rules WHERE rows > 0"""
)

"""The top-words report: for each group, the N most frequent words.

Each row carries the group's valid comment count, mean score and token
total, the word's occurrences and its relative frequency, and its rank.
Three plan shapes compute the same rows:

* :func:`report_recompute` normalizes the input separately for each of the
  three aggregates and joins the whole vocabulary before ranking. It shares
  nothing and serves as the differential baseline.
* :func:`report_shared` normalizes once into a repartitioned, persisted
  table that all aggregates reuse. The caller releases it after its action.
* :func:`report_one_pass` (the default of :func:`top_words_report`) needs no
  cache and no join: one scan, one tokenizer pass, and one aggregate with a
  row per (group, word) and one per group. A single window per group ranks
  the group's own row first and its words after it, and hands the group's
  measures to the words that it keeps.

All three cut groups with a partial ``WindowGroupLimit`` and never hold a
group's vocabulary in one task, so a very large community is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from wordstats.functions.text import tokenize
from wordstats.operators.clean import VALID_COMMENTS_SQL, normalize_comments, valid_typed_comments, with_tokens
from wordstats.operators.counts import (
    GROUP_KEYS,
    comment_stats,
    group_stats,
    relative_frequency,
    token_totals,
    word_counts,
)
from wordstats.operators.ranking import by_count_then_word, top_n_per_group

DEFAULT_TOP_N = 10
DEFAULT_PARTITIONS = 200

# Columns and types of the report.
REPORT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("subreddit", StringType()),
        StructField("comments", LongType()),
        StructField("avg_score", DoubleType()),
        StructField("word", StringType()),
        StructField("occurrences", LongType()),
        StructField("total_tokens", LongType()),
        StructField("relative_frequency", DoubleType()),
        StructField("rank", IntegerType()),
    ]
)

# Stand-in key for reports over the whole corpus as one group.
_ALL = "_all"


def _report_columns(keys: Sequence[str]) -> list:
    return [*keys, "comments", "avg_score", "word", "occurrences", "total_tokens", "relative_frequency", "rank"]


def rank_and_attach(
    counts: DataFrame, stats: DataFrame, top_n: int, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Rank word counts within groups, keep top_n, then attach the group measures."""
    ranked = top_n_per_group(counts, keys, by_count_then_word(), top_n)
    joined = ranked.join(stats, list(keys), "inner")
    return joined.select(
        *keys, "comments", "avg_score", "word", "occurrences", "total_tokens", relative_frequency(), "rank"
    )


def report_from_normalized(normalized: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The report over an already normalized comment table."""
    keys, normalized = _with_group_keys(normalized, keys)
    report = rank_and_attach(word_counts(normalized, keys), group_stats(normalized, keys), top_n, keys)
    return _drop_stand_in(report)


def report_recompute(
    read_raw: Callable[[], DataFrame], top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """The report with nothing shared: each aggregate reads and normalizes on its own.

    ``read_raw`` is called once per aggregate. Word counts are joined to
    token totals and comment statistics first and ranked afterwards.
    """
    def normalized():
        return _with_group_keys(normalize_comments(read_raw()), keys)[1]

    group = _group_keys(keys)
    measures = (
        word_counts(normalized(), group)
        .join(token_totals(normalized(), group), group, "inner")
        .join(comment_stats(normalized(), group), group, "inner")
        .select(*group, "comments", "avg_score", "word", "occurrences", "total_tokens", relative_frequency())
    )
    ranked = top_n_per_group(measures, group, by_count_then_word(), top_n)
    return _drop_stand_in(ranked.select(*_report_columns(group)))


def shared_normalized(raw: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Tokenized comments in ``partitions`` even parts, persisted for reuse by several aggregates.

    Comments are dealt out before they are tokenized, so that an input which
    Spark cannot split is not tokenized in one task.
    The persisted table holds rows before the token check, so Catalyst has no
    filter to push beneath the tokenizer; callers apply it on the cached
    rows. Unpersist the result once the action that uses it is done.
    """
    typed = valid_typed_comments(raw)
    if partitions and partitions > 0:
        typed = typed.repartition(int(partitions))
    return with_tokens(typed).persist(StorageLevel.MEMORY_AND_DISK)


def report_shared(cached: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The report over a table made by :func:`shared_normalized`."""
    return report_from_normalized(cached.where(F.size("tokens") > 0), top_n, keys)


def report_one_pass(raw: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """The report from one scan and one tokenizer pass, with no cache and no join.

    Each kept comment has exactly one token at position 0 and a tokenless
    comment has none, so rows at position 0 count the comments and sum their
    scores. One grouping-sets aggregate yields a row per (group, word) and a
    row per group (its comments, score sum and token total), both partially
    aggregated before the shuffle. One window per group then ranks the
    group row first and its words after it, keeping top_n + 1 rows through a
    partial ``WindowGroupLimit``, and spreads the group row's measures over
    the kept words. The tokenizer expression feeds ``posexplode`` directly,
    so Catalyst infers no filter that would run it a second time.
    """
    keys, typed = _with_group_keys(valid_typed_comments(raw), keys)
    exploded = typed.select(*keys, "score", F.posexplode(tokenize("body")).alias("pos", "word"))
    first = F.col("pos") == 0
    sets = exploded.groupingSets([[*keys, "word"], list(keys)], *keys, "word").agg(
        F.count("*").alias("occurrences"),
        F.count(F.when(first, 1)).alias("_comments"),
        F.sum(F.when(first, F.col("score"))).alias("_score_sum"),
        F.grouping_id().alias("_set"),
    )
    # The group row (_set > 0) sorts before every word of its group.
    order = [F.col("_set").desc(), *by_count_then_word()]
    kept = top_n_per_group(sets, keys, order, int(top_n) + 1, rank_col="_place")
    whole_group = Window.partitionBy(*keys)
    group_row = F.col("_set") > 0

    def from_group_row(col: str):
        return F.max(F.when(group_row, F.col(col))).over(whole_group)

    measured = kept.select(
        *keys,
        "word",
        "occurrences",
        "_set",
        (F.col("_place") - 1).alias("rank"),
        from_group_row("_comments").alias("comments"),
        (from_group_row("_score_sum") / from_group_row("_comments")).alias("avg_score"),
        from_group_row("occurrences").alias("total_tokens"),
    )
    report = measured.where(~group_row).select(
        *keys, "comments", "avg_score", "word", "occurrences", "total_tokens", relative_frequency(), "rank"
    )
    return _drop_stand_in(report)


def top_words_report(
    raw: DataFrame, top_n: int = DEFAULT_TOP_N, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """The top-words report of raw comments, lazily, with the one-pass plan."""
    return report_one_pass(raw, top_n, keys)


def _group_keys(keys: Sequence[str]) -> list[str]:
    return list(keys) if keys else [_ALL]


def _with_group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[list[str], DataFrame]:
    """Reports over the whole corpus use a constant stand-in key."""
    if keys:
        return list(keys), df
    return [_ALL], df.withColumn(_ALL, F.lit(0))


def _drop_stand_in(df: DataFrame) -> DataFrame:
    return df.drop(_ALL) if _ALL in df.columns else df


# DuckDB statement of the report over a ``raw_comments`` view, for tests.
# REPORT_OVER_VALID_SQL ranks the rows of any ``valid`` CTE (year,
# subreddit, score, tokens).
REPORT_OVER_VALID_SQL = """, stats AS (
  SELECT year, subreddit, count(*) AS comments, sum(score) / count(*) AS avg_score,
         CAST(sum(len(tokens)) AS BIGINT) AS total_tokens
  FROM valid GROUP BY year, subreddit
), counts AS (
  SELECT year, subreddit, word, count(*) AS occurrences
  FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid)
  GROUP BY year, subreddit, word
)
SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens,
       CAST(occurrences AS DOUBLE) / total_tokens AS relative_frequency,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY occurrences DESC, word) AS INTEGER) AS rank
FROM counts JOIN stats USING (year, subreddit)
QUALIFY rank <= 10
"""

TOP_WORDS_REPORT_SQL = VALID_COMMENTS_SQL + REPORT_OVER_VALID_SQL

# The same report with other groupings, as DuckDB statements for tests.
_GROUPED_REPORT_SQL = (
    VALID_COMMENTS_SQL
    + """, stats AS (
  SELECT KEY, count(*) AS comments, sum(score) / count(*) AS avg_score,
         CAST(sum(len(tokens)) AS BIGINT) AS total_tokens
  FROM valid GROUP BY KEY
), counts AS (
  SELECT KEY, word, count(*) AS occurrences
  FROM (SELECT KEY, unnest(tokens) AS word FROM valid) GROUP BY KEY, word
)
SELECT KEY, comments, avg_score, word, occurrences, total_tokens,
       CAST(occurrences AS DOUBLE) / total_tokens AS relative_frequency,
       CAST(row_number() OVER (PARTITION BY KEY ORDER BY occurrences DESC, word) AS INTEGER) AS rank
FROM counts JOIN stats USING (KEY)
QUALIFY rank <= 10
"""
)

TOP_WORDS_PER_SUBREDDIT_SQL = _GROUPED_REPORT_SQL.replace("KEY", "subreddit")
TOP_WORDS_PER_YEAR_SQL = _GROUPED_REPORT_SQL.replace("KEY", "year")
TOP_WORDS_OVERALL_SQL = (
    VALID_COMMENTS_SQL
    + """, counts AS (
  SELECT word, count(*) AS occurrences FROM (SELECT unnest(tokens) AS word FROM valid) GROUP BY word
)
SELECT word, occurrences, (SELECT CAST(sum(len(tokens)) AS BIGINT) FROM valid) AS total_tokens,
       CAST(occurrences AS DOUBLE) / (SELECT sum(len(tokens)) FROM valid) AS relative_frequency,
       CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank
FROM counts
QUALIFY rank <= 10
"""
)
SORT_REPORT_SQL = (
    "SELECT *, row_number() OVER (ORDER BY year, subreddit, rank, word) AS position FROM ("
    + TOP_WORDS_REPORT_SQL
    + ")"
)

# The report after dropping raw rows that are equal in every column.
TOP_WORDS_REPORT_DEDUP_SQL = TOP_WORDS_REPORT_SQL.replace(
    "FROM raw_comments", "FROM (SELECT DISTINCT * FROM raw_comments)"
)

"""Word and group aggregates over normalized comments.

All aggregates are hash aggregations with a partial (map-side) and a final
phase, so a community that holds a large share of the rows is collapsed to
one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.operators.clean import VALID_COMMENTS_SQL

GROUP_KEYS = ("year", "subreddit")


def token_occurrences(normalized: DataFrame) -> DataFrame:
    """One row per token of each comment: comment_id, year, subreddit, position, word."""
    return normalized.select(
        "comment_id", "year", "subreddit", F.posexplode("tokens").alias("position", "word")
    )


def word_counts(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Occurrences of every word per group, repeats within a comment included."""
    words = normalized.select(*keys, F.explode("tokens").alias("word"))
    return words.groupBy(*keys, "word").agg(F.count("*").alias("occurrences"))


def token_totals(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Retained tokens per group: the denominator of relative frequency."""
    return normalized.groupBy(*keys).agg(F.sum(F.size("tokens")).cast("bigint").alias("total_tokens"))


def comment_stats(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Valid comments and their mean score per group, one vote per comment.

    The mean is the plain sum over the count, so NaN and infinities carry
    into it exactly as in IEEE arithmetic.
    """
    return normalized.groupBy(*keys).agg(
        F.count("*").alias("comments"),
        (F.sum("score") / F.count("*")).alias("avg_score"),
    )


def group_stats(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """comment_stats and token_totals in one aggregate: comments, avg_score, total_tokens."""
    return normalized.groupBy(*keys).agg(
        F.count("*").alias("comments"),
        (F.sum("score") / F.count("*")).alias("avg_score"),
        F.sum(F.size("tokens")).cast("bigint").alias("total_tokens"),
    )


def relative_frequency() -> F.Column:
    """occurrences / total_tokens, unrounded."""
    return (F.col("occurrences") / F.col("total_tokens")).alias("relative_frequency")


def word_and_group_counts(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Per (group, word) and per group counts from one pass, checkpointed.

    Rows with ``_set = 0`` are words (occurrences); rows with ``_set = 1``
    are groups (occurrences = total_tokens, ``_comments``, ``_score_sum``).
    Each comment counts and sums its score on its first token. Several
    branches read the result, so it is written once to the checkpoint
    folder instead of re-reading and re-tokenizing the input per branch;
    it is far smaller than the input text.
    """
    from wordstats.storage import materialize

    exploded = normalized.select(*keys, "score", F.posexplode("tokens").alias("_pos", "word"))
    first = F.col("_pos") == 0
    sets = exploded.groupingSets([[*keys, "word"], list(keys)], *keys, "word").agg(
        F.count("*").alias("occurrences"),
        F.count(F.when(first, 1)).alias("_comments"),
        F.sum(F.when(first, F.col("score"))).alias("_score_sum"),
        F.grouping_id().alias("_set"),
    )
    return materialize(sets)


def split_word_and_group_counts(sets: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> tuple[DataFrame, DataFrame]:
    """(word counts, group measures) from :func:`word_and_group_counts`."""
    words = sets.where(F.col("_set") == 0).select(*keys, "word", "occurrences")
    groups = sets.where(F.col("_set") > 0).select(
        *keys,
        F.col("_comments").alias("comments"),
        (F.col("_score_sum") / F.col("_comments")).alias("avg_score"),
        F.col("occurrences").cast("bigint").alias("total_tokens"),
    )
    return words, groups


def group_measures(normalized: DataFrame, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Every word of every group with its group's measures and relative frequency.

    An inner equi-join on the group keys; no row is lost because both sides
    come from the same comments. The group side has one row per group, so
    Spark broadcasts it when its measured size is under the broadcast
    threshold, and otherwise sort-merge joins with adaptive splitting of a
    skewed group. Both sides come from one checkpointed pass over the input.
    """
    words, groups = split_word_and_group_counts(word_and_group_counts(normalized, keys), keys)
    joined = words.join(groups, list(keys), "inner")
    return joined.select(
        *keys, "comments", "avg_score", "word", "occurrences", "total_tokens", relative_frequency()
    )


# DuckDB statements of the aggregates over a ``raw_comments`` view, for tests.
TOKEN_OCCURRENCES_SQL = (
    VALID_COMMENTS_SQL
    + """SELECT comment_id, year, subreddit, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS position,
       unnest(tokens) AS word FROM valid"""
)

WORD_COUNTS_SQL = (
    VALID_COMMENTS_SQL
    + """SELECT year, subreddit, word, count(*) AS occurrences
FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid) GROUP BY year, subreddit, word"""
)

TOKEN_TOTALS_SQL = (
    VALID_COMMENTS_SQL
    + "SELECT year, subreddit, CAST(sum(len(tokens)) AS BIGINT) AS total_tokens FROM valid GROUP BY year, subreddit"
)

COMMENT_STATS_SQL = (
    VALID_COMMENTS_SQL
    + "SELECT year, subreddit, count(*) AS comments, sum(score) / count(*) AS avg_score FROM valid GROUP BY year, subreddit"
)

GROUP_MEASURES_SQL = (
    VALID_COMMENTS_SQL
    + """, stats AS (
  SELECT year, subreddit, count(*) AS comments, sum(score) / count(*) AS avg_score,
         CAST(sum(len(tokens)) AS BIGINT) AS total_tokens
  FROM valid GROUP BY year, subreddit
), counts AS (
  SELECT year, subreddit, word, count(*) AS occurrences
  FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid) GROUP BY year, subreddit, word
)
SELECT year, subreddit, comments, avg_score, word, occurrences, total_tokens,
       CAST(occurrences AS DOUBLE) / total_tokens AS relative_frequency
FROM counts JOIN stats USING (year, subreddit)"""
)

TOP_N_WORDS_PER_GROUP_SQL = (
    "SELECT year, subreddit, word, occurrences,"
    " CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY occurrences DESC, word) AS INTEGER) AS rank"
    " FROM (" + WORD_COUNTS_SQL + ") QUALIFY rank <= 10"
)

"""Erasure of authors from stored comments and the word counts made of them.

A store is a folder with two tables, both partitioned by ``shard``: the
comments, dealt by their author, and the word counts of each shard's comments.
An erasure rewrites only the shards that hold a listed author, and counts those
shards anew from the comments that stay. Nothing is subtracted, so repeating
any step gives the same tables.

What stays of the touched shards is written aside before the shards are
replaced, and ``progress`` tells when that copy is whole. An erasure that was
stopped is finished from it by the next one.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordstats.operators.clean import VALID_COMMENTS_SQL
from wordstats.operators.replies import real_author

SHARDS = 64
# Rows that one task groups, so that its memory stays the same however large the stored files are.
ROWS_PER_TASK = 500_000
COMMENTS_SCHEMA = "comment_id string, year int, subreddit string, score double, tokens array<string>, author string, shard int"
COUNTS_SCHEMA = "year int, subreddit string, word string, occurrences bigint, shard int"


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}"


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(_path(folder, table))


def _replace_shards(rows: DataFrame, folder: str, table: str) -> None:
    """Write ``rows`` in place of what the table has in their shards; large shards are split over tasks."""
    writer = rows.hint("rebalance", "shard").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("shard").parquet(_path(folder, table))


def _marks(spark: SparkSession, shards: list[int], schema: str) -> DataFrame:
    """A row with nothing but its shard for each of ``shards``, so that one which loses all its rows is replaced too."""
    return spark.createDataFrame([(s,) for s in shards], "shard int").select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema) if f.name != "shard"), "shard"
    )


def _deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys``, about ``ROWS_PER_TASK`` to a task, or fewer where there are tasks to spare."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
    return rows.repartition(tasks, *keys)


def _count_words(comments: DataFrame) -> DataFrame:
    """How often each word occurs per year, community and shard."""
    keys = ("year", "subreddit", "word", "shard")
    words = comments.select("year", "subreddit", F.explode("tokens").alias("word"), "shard")
    n_words = comments.agg(F.sum(F.size("tokens"))).first()[0] or 0
    return _deal(words, n_words, *keys).groupBy(*keys).agg(F.count("*").alias("occurrences"))


def _count_shards(spark: SparkSession, folder: str, shards: list[int]) -> None:
    """Count the words of ``shards`` from their stored comments."""
    comments = _read(spark, folder, "comments", COMMENTS_SCHEMA).where(F.col("shard").isin(shards))
    _replace_shards(_count_words(comments).unionByName(_marks(spark, shards, COUNTS_SCHEMA)), folder, "word_counts")


def store_comments(comments: DataFrame, folder: str, shards: int = SHARDS) -> None:
    """Store normalized comments with their ``author``, and their word counts, in a new ``folder``.

    Comments without a named author are dealt by their id, as they can be a
    large part of all.
    """
    shard = F.pmod(F.xxhash64(F.coalesce(real_author(), "comment_id")), F.lit(shards)).cast("int")
    _replace_shards(comments.select("*", shard.alias("shard")), folder, "comments")
    _count_shards(comments.sparkSession, folder, list(range(shards)))


def stored_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The comments of a store, with their authors."""
    return _read(spark, folder, "comments", COMMENTS_SCHEMA).where("year is not null").drop("shard")


def stored_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word occurs per year and community in a store."""
    counts = _read(spark, folder, "word_counts", COUNTS_SCHEMA)
    keys = ("year", "subreddit", "word")
    return _deal(counts.where("word is not null"), counts.count(), *keys).groupBy(*keys).agg(F.sum("occurrences").alias("occurrences"))


def _set_progress(spark: SparkSession, folder: str, shards: list[int]) -> None:
    """Note the shards whose remaining comments lie ready in ``kept``; none when an erasure is finished."""
    spark.createDataFrame([(shards,)], "shards array<int>").coalesce(1).write.mode("overwrite").parquet(_path(folder, "progress"))


def _waiting_shards(spark: SparkSession, folder: str) -> list[int]:
    try:
        noted = _read(spark, folder, "progress", "shards array<int>").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return noted.shards if noted else []


def finish_erasure(spark: SparkSession, folder: str) -> None:
    """Put the comments that stay in place of their shards, if an erasure has laid them ready."""
    shards = _waiting_shards(spark, folder)
    if not shards:
        return
    _replace_shards(_read(spark, folder, "kept", COMMENTS_SCHEMA), folder, "comments")
    _count_shards(spark, folder, shards)
    _set_progress(spark, folder, [])
    spark.createDataFrame([], COMMENTS_SCHEMA).write.mode("overwrite").parquet(_path(folder, "kept"))


def lay_ready(spark: SparkSession, folder: str, authors: DataFrame) -> None:
    """Write aside what stays of every shard that holds one of ``authors``."""
    listed = authors.select(real_author().alias("author")).where("author is not null").distinct()
    comments = _read(spark, folder, "comments", COMMENTS_SCHEMA)
    touched = comments.join(listed, "author", "left_semi").select("shard").distinct().collect()
    shards = sorted(r.shard for r in touched)
    if not shards:
        return
    staying = comments.where(F.col("shard").isin(shards) & F.col("year").isNotNull()).join(listed, "author", "left_anti")
    staying.unionByName(_marks(spark, shards, COMMENTS_SCHEMA)).write.mode("overwrite").parquet(_path(folder, "kept"))
    _set_progress(spark, folder, shards)


def erase_authors(spark: SparkSession, folder: str, authors: DataFrame) -> None:
    """Remove every stored comment of ``authors`` (column ``author``) and bring the word counts up to date.

    Names are compared as written. Unknown names change nothing; null, empty
    and deleted accounts are nobody's name and are never erased.
    """
    finish_erasure(spark, folder)
    lay_ready(spark, folder, authors)
    finish_erasure(spark, folder)


def busiest_authors(comments: DataFrame, n: int) -> DataFrame:
    """The ``n`` named authors with the most rows, ties by name."""
    named = comments.select(real_author().alias("author")).where("author is not null")
    return named.groupBy("author").count().orderBy(F.desc("count"), "author").limit(n).select("author")


# The word counts left without the authors that have the most rows, counted from the start.
WORD_COUNTS_WITHOUT_BUSIEST_SQL = VALID_COMMENTS_SQL + """, busiest AS (
  SELECT author FROM raw_comments WHERE author NOT IN ('', '[deleted]')
  GROUP BY author ORDER BY count(*) DESC, author LIMIT 100
), words AS (SELECT year, subreddit, unnest(tokens) AS word FROM valid WHERE author IS NULL OR author NOT IN (FROM busiest))
SELECT year, subreddit, word, count(*) AS occurrences FROM words GROUP BY year, subreddit, word"""

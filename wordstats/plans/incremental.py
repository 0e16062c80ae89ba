"""Cumulative word counts per community, merged one year's batch at a time.

The stored table is keyed by (subreddit, word) and holds occurrences,
first_year, last_year and years. Batches are merged in ascending year order;
each merge writes a new version of the table next to the old one and then
records the batch in a commit log, so:

* merging a batch that is already recorded changes nothing;
* a stop between batches resumes with the next unrecorded batch;
* a stop inside a merge leaves an unrecorded, ignored version that the next
  run overwrites.

The per-year word counts are computed once, in one pass over the input, and
stored partitioned by year, so each merge reads only its own batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("subreddit", "word")
BATCH_SCHEMA = "subreddit string, word string, occurrences bigint, year int"


def _committed_years(spark: SparkSession, folder: str) -> list[int]:
    log = f"{folder}/commits"
    try:
        rows = spark.read.parquet(log).select("year").distinct().collect()
    except Exception as error:  # an absent log means nothing is merged yet
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return []
        raise
    return sorted(r.year for r in rows)


def _version(folder: str, year: int) -> str:
    return f"{folder}/table/after={year}"


def yearly_word_counts(normalized: DataFrame) -> DataFrame:
    """(year, subreddit, word, occurrences) over normalized comments."""
    words = normalized.select("year", "subreddit", F.explode("tokens").alias("word"))
    return words.groupBy("year", "subreddit", "word").agg(F.count("*").alias("occurrences"))


def stage_batches(normalized: DataFrame, folder: str) -> str:
    """Store the counts of years not merged yet, partitioned by year; returns their path."""
    path = f"{folder}/batches"
    merged = _committed_years(normalized.sparkSession, folder)
    waiting = normalized.where(~F.col("year").isin(merged)) if merged else normalized
    yearly_word_counts(waiting).write.mode("overwrite").partitionBy("year").parquet(path)
    return path


def merge_batch(spark: SparkSession, folder: str, batches: str, year: int) -> bool:
    """Merge one year's counts into the table; returns False when already merged."""
    done = _committed_years(spark, folder)
    if year in done:
        return False
    if done and year < max(done):
        raise ValueError(f"batch {year} is older than the merged batch {max(done)}")
    batch = (
        spark.read.schema(BATCH_SCHEMA).parquet(batches)
        .where(F.col("year") == year)
        .select(*KEYS, "occurrences", F.lit(year).alias("first_year"), F.lit(year).alias("last_year"),
                F.lit(1).alias("years"))
    )
    if done:
        current = spark.read.parquet(_version(folder, max(done)))
        merged = (
            current.unionByName(batch)
            .groupBy(*KEYS)
            .agg(
                F.sum("occurrences").cast("bigint").alias("occurrences"),
                F.min("first_year").alias("first_year"),
                F.max("last_year").alias("last_year"),
                F.sum("years").cast("int").alias("years"),
            )
        )
    else:
        merged = batch
    merged.write.mode("overwrite").parquet(_version(folder, year))
    spark.createDataFrame([(year,)], "year int").write.mode("append").parquet(f"{folder}/commits")
    return True


def merge_all(spark: SparkSession, normalized: DataFrame, folder: str) -> DataFrame:
    """Merge every year of ``normalized`` in ascending order; returns the final table."""
    batches = stage_batches(normalized, folder)
    years = sorted(r.year for r in spark.read.schema(BATCH_SCHEMA).parquet(batches).select("year").distinct().collect())
    for year in years:
        merge_batch(spark, folder, batches, year)
    return current_table(spark, folder)


def current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table after the last recorded batch."""
    done = _committed_years(spark, folder)
    if not done:
        return spark.createDataFrame(
            [], "subreddit string, word string, occurrences bigint, first_year int, last_year int, years int"
        )
    table = spark.read.parquet(_version(folder, max(done)))
    return table.select(
        *KEYS,
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("first_year").cast("int").alias("first_year"),
        F.col("last_year").cast("int").alias("last_year"),
        F.col("years").cast("int").alias("years"),
    )

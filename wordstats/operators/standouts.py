"""Comments that score far above their community's norm, from tables that are laid out for this join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstats.operators.clean import VALID_COMMENTS_SQL

GROUP = ("subreddit", "year", "part")
BUCKETS = 64
#: A group's comments are dealt to this many parts, so that no bucket gets all of a very large community.
PARTS = 16
MIN_Z = 3.0
#: Scores beyond this size are taken for damaged.
MAX_SCORE = 1e9

COMMENTS, NORMS = "comments_by_community", "norms_by_community"


def store_by_community(rows: DataFrame, table: str, folder: str, buckets: int = BUCKETS) -> None:
    """Save ``rows`` as a table in ``folder``, bucketed by community, year and part; replaces an earlier one.

    The rows are dealt to tasks like the buckets, so each bucket is one file.
    """
    (
        rows.repartition(buckets, *GROUP).write.mode("overwrite").format("parquet")
        .bucketBy(buckets, *GROUP).sortBy(*GROUP).option("path", f"{folder.rstrip('/')}/{table}").saveAsTable(table)
    )


def store_scores(normalized: DataFrame, folder: str, buckets: int = BUCKETS, parts: int = PARTS) -> None:
    """Store comments with usable scores and the mean and deviation of each community and year, in the same layout.

    The norms are stored once for each part of a group.
    """
    spark = normalized.sparkSession
    usable = normalized.where(~F.isnan("score") & (F.abs("score") <= MAX_SCORE))
    part = F.pmod(F.xxhash64("comment_id"), F.lit(parts)).cast("int")
    store_by_community(usable.withColumn("part", part), COMMENTS, folder, buckets)
    norms = spark.table(COMMENTS).groupBy("subreddit", "year").agg(F.mean("score").alias("mean_score"), F.stddev_pop("score").alias("deviation"))
    store_by_community(norms.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))), NORMS, folder, buckets)


def standout_comments(spark: SparkSession, min_z: float = MIN_Z) -> DataFrame:
    """Stored comments at least ``min_z`` deviations above the mean of their community and year.

    Both tables are read bucket by bucket, so the join moves no rows, however
    often it is repeated. Groups whose scores are all equal have no standouts.
    """
    joined = spark.table(COMMENTS).join(spark.table(NORMS).hint("merge"), list(GROUP)).where("deviation > 0")
    scored = joined.withColumn("z_score", (F.col("score") - F.col("mean_score")) / F.col("deviation"))
    return scored.where(F.col("z_score") >= min_z).select("comment_id", "year", "subreddit", "score", "mean_score", "z_score")


STANDOUT_COMMENTS_SQL = VALID_COMMENTS_SQL + f""", usable AS (
  SELECT * FROM valid WHERE NOT isnan(score) AND abs(score) <= {MAX_SCORE}
), norms AS (
  SELECT year, subreddit, avg(score) AS mean_score, stddev_pop(score) AS deviation FROM usable GROUP BY year, subreddit
)
SELECT comment_id, year, subreddit, score, mean_score, (score - mean_score) / deviation AS z_score
FROM usable JOIN norms USING (year, subreddit) WHERE deviation > 0 AND (score - mean_score) / deviation >= {MIN_Z}"""

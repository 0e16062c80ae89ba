"""Reading the named tables of a dataset folder.

A dataset folder holds one Parquet table per name (``raw_comments.parquet``,
``comment_feed.parquet``, ``report_left.parquet``, ...). Jobs take the folder
as an argument, so the same code runs over a local folder or an object-store
prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path``, replacing any earlier table, and read it back.

    Spark's commit protocol publishes the files only when the job succeeds,
    so a rerun after a failure replaces the whole table and never appends.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

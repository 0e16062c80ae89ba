"""Intermediate tables of a job, kept as Parquet in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordstats.storage import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back.

    The files cut the lineage, so a lost executor never means recomputing the
    raw input, and they tell Spark the table's true size, so a later join
    broadcasts it only when it is small enough.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

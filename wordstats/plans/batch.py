"""Batch jobs that read a raw comment dump and write the report as CSV.

``run_naive_report`` shares nothing between its aggregates;
``run_optimized_report`` (the default job) normalizes once into a shared,
repartitioned table and releases it after the write. Both write one headed
CSV file sorted by year, subreddit, rank and word, replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from wordstats.plans.report import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOP_N,
    report_recompute,
    report_shared,
    shared_normalized,
)
from wordstats.sources.comments import read_raw_comments
from wordstats.sources.reports import write_report_csv


def run_naive_report(
    spark: SparkSession, input_path: str, output_path: str, top_n: int = DEFAULT_TOP_N, fmt: str = "csv", **options
) -> None:
    """Top words per (year, subreddit) with no shared work, written as one CSV file."""
    def read_raw():
        return read_raw_comments(spark, input_path, fmt, **options)

    write_report_csv(report_recompute(read_raw, top_n), output_path)


def run_optimized_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    top_n: int = DEFAULT_TOP_N,
    partitions: int = DEFAULT_PARTITIONS,
    fmt: str = "csv",
    **options,
) -> None:
    """Top words per (year, subreddit) from one normalized, shared table.

    The input is read and tokenized once; the persisted table is released
    after the write, whether or not the write succeeds.
    """
    cached = shared_normalized(read_raw_comments(spark, input_path, fmt, **options), partitions)
    try:
        write_report_csv(report_shared(cached, top_n), output_path)
    finally:
        cached.unpersist()

"""Reading and writing the top-words report as a headed CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The report's columns, in published order.
REPORT_COLUMNS = (
    "year", "subreddit", "comments", "avg_score", "word",
    "occurrences", "total_tokens", "relative_frequency", "rank",
)

# The report's published total order.
REPORT_ORDER = ("year", "subreddit", "rank", "word")


def align_report(stored: DataFrame) -> DataFrame:
    """The nine report columns by name, as text; extra columns are dropped.

    A missing column raises Spark's analysis error.
    """
    return stored.select(*[F.col(c).cast("string").alias(c) for c in REPORT_COLUMNS])


def read_stored_report(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """A stored report read back as text with its nine columns aligned by name."""
    if fmt == "csv":
        stored = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
    else:
        stored = spark.read.format(fmt).load(path)
    return align_report(stored)


def in_one_sorted_partition(report: DataFrame) -> DataFrame:
    """The report's columns and rows in published order, all in one partition."""
    return report.select(*REPORT_COLUMNS).repartition(1).sortWithinPartitions(*REPORT_ORDER)


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write the report as one headed CSV file in its published order.

    One task writes the file, so it also sorts the rows, spilling to disk where
    they exceed its memory; the report has a bounded number of rows per group.
    ``overwrite`` replaces earlier output; Spark's commit protocol only
    publishes the folder once the job succeeds, so a rerun after a stop
    rewrites the whole output.
    """
    (
        in_one_sorted_partition(report)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report folder written by :func:`write_report_csv`, every field as text."""
    return read_stored_report(spark, path, "csv")

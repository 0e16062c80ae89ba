"""Source step for raw comment dumps.

The dump is read exactly as a header CSV reader delivers it: every column is
nullable text and columns are found by name, so column order and extra
columns do not matter, while a missing required column is an error raised by
Spark's name resolution. Nothing is parsed or trimmed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a raw comment that the report and its audits use.
RAW_COLUMNS = ("comment_id", "year", "subreddit", "score", "body")


def read_raw_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Header CSV as all-text columns, from a folder, file or object-store URI.

    The default dialect is Spark's: one record per line and backslash
    escapes. Pass ``multiLine="true", escape='"'`` for RFC 4180 files whose
    quoted fields span lines.
    """
    return spark.read.option("header", "true").options(**options).csv(path)


# Columns a dump may lack; they read as null. The others are required.
OPTIONAL_COLUMNS = ("comment_id",)


def select_raw_columns(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """The raw columns by name, cast to text; values unchanged.

    A missing required column raises Spark's analysis error; a missing
    optional one reads as null.
    """
    present = set(raw.columns)

    def pick(c: str):
        if c in OPTIONAL_COLUMNS and c not in present:
            return F.lit(None).cast("string").alias(c)
        return F.col(c).cast("string").alias(c)

    return raw.select(*[pick(c) for c in columns])


def read_raw_comments(
    spark: SparkSession, path: str, fmt: str = "csv", partitions: int | None = None, **options: str
) -> DataFrame:
    """Raw comments from ``path`` as text: comment_id, year, subreddit, score, body.

    Tokenizing runs in the tasks that read the input. ``partitions`` deals the
    rows out to that many tasks first, for inputs that Spark cannot split (one
    gzip file, one Parquet row group).
    """
    raw = read_raw_csv(spark, path, **options) if fmt == "csv" else spark.read.format(fmt).options(**options).load(path)
    comments = select_raw_columns(raw)
    return comments.repartition(partitions) if partitions else comments

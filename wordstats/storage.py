"""Where jobs keep the tables and files they write.

Jobs that materialize data (reports, normalized tables, quarantine tables,
streaming checkpoints) write under the session's shared checkpoint folder,
``spark.checkpoint.dir``, which on a cluster must be a shared file system or
object store that every executor reaches. Only a local-mode session with no
such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="wordstats-")
    context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/wordstats/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str = "tables") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    For tables that later steps read more than once. The files cut the
    lineage, so a lost executor does not force recomputing them from the raw
    input, and each reader takes only the columns it needs.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

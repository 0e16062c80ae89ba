"""Removal of lines that repeat across documents: boilerplate, menus, copied passages."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstats.llm.quality import let
from wordstats.llm.store import stored

MIN_CHARS = 10
MIN_DOCUMENTS = 2
WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What a line is compared by: stripped of ASCII white space, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def dedupe_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with ``text`` without its repeated lines, ``n_lines`` before and ``n_dropped``.

    A line whose key has ``min_chars`` characters or more and occurs in
    ``min_documents`` documents or more stays only in the one with the
    smallest ``doc_id``. Other lines stay, in their order. A null or empty text
    is one empty line. Exact copies of a row count as one document and each
    keep their row. Columns ``n_lines`` and ``n_dropped`` of ``docs`` are replaced.

    Lines are counted by a 128-bit hash of their key, pre-aggregated before the
    shuffle, and each document's text is shuffled once, to meet the positions
    it loses.
    """
    texts = docs.drop("n_lines", "n_dropped", "_lost").withColumn("text", F.coalesce("text", F.lit("")))
    keys = (
        texts.select("doc_id", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .select("doc_id", "position", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    lines = stored(keys, "lines")
    spread = F.min("doc_id") != F.max("doc_id") if min_documents == 2 else F.count_distinct("doc_id") >= min_documents
    repeated = stored(
        lines.groupBy("h1", "h2").agg(F.min("doc_id").alias("keeper"), spread.alias("spread")).where("spread").drop("spread"),
        "lines",
    )
    losses = (
        lines.join(repeated, ["h1", "h2"]).where("doc_id <> keeper")
        .groupBy("doc_id").agg(F.collect_set("position").alias("_lost"))
    )
    parts = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "_lost")
    return texts.join(losses, "doc_id", "left").withColumns({
        "n_lines": F.size(parts).cast("long"),
        "n_dropped": F.when(F.col("_lost").isNull(), 0).otherwise(F.size("_lost")).cast("long"),
        "text": F.when(F.col("_lost").isNull(), F.col("text")).otherwise(F.array_join(let(parts, lambda p: F.transform(kept, lambda i: F.get(p, i))), "\n")),
    }).drop("_lost")

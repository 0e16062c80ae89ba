"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordstats.llm import line_dedup, mixing, packing, quality, simhash
from wordstats.llm.store import stored
from wordstats.sources.tables import read_table


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns and all others in one, where a step's own columns cannot replace them."""
    return docs.select(*used, F.struct(*[c for c in docs.columns if c not in used]).alias("_others"))


def put_back(found: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again, after a step over :func:`set_aside`."""
    return found.select(*[c if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop what the quality rules reject, judged against the labelled good documents."""
    trusted = quality.trusted_documents(read_table(spark, tables_dir, "labels"))
    judged = quality.judge_documents(set_aside(docs, "doc_id", "text"), trusted)
    return put_back(judged.where("kept"), docs, "doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines that repeat across documents out of all but the first; ``n_chars`` follows the text."""
    kept = put_back(line_dedup.dedupe_lines(set_aside(docs, "doc_id", "text")), docs, "doc_id", "text")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group with near fingerprints."""
    return simhash.keep_one_each(docs).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring domains, languages and sources towards their target weights by reading scarce ones twice; no text is left out."""
    used = [c for c in ("doc_id", "text", *mixing.LEVELS) if c in docs.columns]
    mixed = mixing.mix_sources(mixing.with_domain(set_aside(docs, *used)), budget_share=1.5, max_epochs=2, min_epochs=1)
    return put_back(mixed, docs, *used)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences, one row per piece with its token ids.

    Where a document is read more than once, each reading belongs to an
    ``epoch`` of its own. Epochs are packed one after another, in a new order
    each, so that no sequence has a text twice.
    """
    epoch = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    readings = docs.select("doc_id", "text", epoch.alias("epoch"))
    return packing.pack_documents(readings.sortWithinPartitions("epoch", F.xxhash64("epoch", "doc_id")), epoch="epoch")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of the table ``documents``; every stage before the last is stored and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)

"""Entry points of the training-data operators: each takes ``(spark, tables_dir)`` and covers its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstats.llm import (
    disclosure,
    embedding_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    phrases,
    quality,
    secrets,
    simhash,
    url_filter,
    whitening,
)
from wordstats.sources.tables import read_table


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint in hexadecimal and its group of near copies."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def deduped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses as repeated, and the hash of what stays."""
    kept = line_dedup.dedupe_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, score and verdict of each document, judged against the labelled good ones."""
    trusted = quality.trusted_documents(read_table(spark, tables_dir, "labels"))
    judged = quality.judge_documents(read_table(spark, tables_dir, "documents"), trusted)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that a mixture to target weights reads, with the epoch in which it reads them."""
    docs = mixing.with_domain(read_table(spark, tables_dir, "documents"))
    return mixing.mix_sources(docs).select("doc_id", "domain", "lang", "source", "epoch", mixing.token_count(F.col("text")).alias("n_tokens"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label."""
    return embedding_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, counted by kind, and all spans to take out."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*disclosure.KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = disclosure.find_disclosures(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *map(count, disclosure.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def owned_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document, counted by kind, and all their spans.

    A source is taken as the owner of its documents, and its documents in one
    language as a repository. ``n_live`` counts values that few owners hold.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.find_secrets(docs, F.col("source"), F.concat_ws("/", "source", "lang"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secrets.CERTAIN), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases that hold together best."""
    return phrases.mine_phrases(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened components."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))

"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when it is set in over half
of the document's shingle hashes. Documents whose fingerprints differ in few
bits are near copies. Fingerprints are compared through a table of their
Hamming distances to fixed reference fingerprints: by the triangle inequality
two fingerprints within ``max_bits`` of each other differ by at most
``max_bits`` in every column of that table, so most pairs are discarded before
their own distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.llm.components import connected_components, merge_links
from wordstats.llm.store import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Reference fingerprints of the distance table.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 12, dtype=np.uint64)
#: A band's fingerprints are compared in parts of about this many.
PART_ROWS = 2048
#: Pairs held in memory at once while comparing.
PAIR_BLOCK = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text, unsigned; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and
    repeated shingles count each time. A text shorter than a shingle is one
    shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), 1 << 16):
        hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts[k : k + (1 << 16)], stops[k : k + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit number, for every document."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": marks.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, "doc_id long, fingerprint long")


def pairs_within(groups: list[np.ndarray], max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs into the joined ``groups``, of one group each, at most ``max_bits`` apart."""
    values = np.concatenate(groups)
    table = np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)
    after = np.concatenate([np.arange(len(g) - 1, -1, -1) for g in groups])
    total = np.concatenate([[0], np.cumsum(after)])
    first = 0
    while first < len(values):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIR_BLOCK, "right")) - 1)
        left = np.repeat(np.arange(first, last), after[first:last])
        right = left + 1 + np.arange(len(left)) - (total[left] - total[first])
        for column in table.T:
            near = np.abs(column[left] - column[right]) <= max_bits
            left, right = left[near], right[near]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        yield left[near], right[near]
        first = last


def fingerprint_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart, directly or through others.

    ``marks`` has one distinct ``fingerprint`` a row. Only fingerprints that
    agree in some band are compared: of ``max_bits + 2`` bit ranges at most
    ``max_bits`` can differ, so two near fingerprints agree in two ranges at
    least. A band that many fingerprints share is dealt out in pairs of parts,
    so no task holds more than two parts.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    ranges = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(ranges, 2)]
    banded = marks.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])).alias("b"),
    ).select("fingerprint", "b.*")
    large = stored(
        banded.groupBy("band", "bits").count().where(F.col("count") > PART_ROWS)
        .select("band", "bits", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts")),
        "simhash",
    )
    parts = F.coalesce("parts", F.lit(1))
    cells = (
        banded.join(large, ["band", "bits"], "left")
        .select("band", "bits", "fingerprint", parts.alias("parts"), F.pmod(F.xxhash64("fingerprint", "band"), parts).cast("int").alias("part"))
        .select("band", "bits", "fingerprint", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("band", "bits", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = [np.asarray(m, np.int64).view(np.uint64) for m in batch["members"]]
            if groups:
                values = np.concatenate(groups).view(np.int64)
                roots = np.arange(len(values))
                for left, right in pairs_within(groups, max_bits):
                    roots = merge_links(roots, left, right)
                linked = roots != np.arange(len(values))
                yield pd.DataFrame({"a": values[linked], "b": values[roots[linked]]})

    return cells.mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest ``doc_id`` it is linked with.

    Links run through chains of near fingerprints. A null or empty text has
    fingerprint 0 and is linked like any other; a document like no other is
    its own component. Repeated rows each get their row. Only fingerprints
    and ids are shuffled, never texts. An empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, shingle_words), "simhash")
    firsts = stored(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = stored(fingerprint_links(firsts.select("fingerprint"), max_bits).distinct(), "simhash")
    for side in ("a", "b"):
        links = links.join(firsts.select(F.col("fingerprint").alias(side), F.col("first_id").alias(f"{side}_id")), side)
    groups = connected_components(links.select("a_id", "b_id")).withColumnRenamed("node", "first_id")
    owners = stored(
        firsts.join(groups, "first_id", "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id")),
        "simhash",
    )
    return marks.join(owners, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of every group of near duplicates, that with the smallest ``doc_id``."""
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(dropped, "simhash"), "doc_id", "left_anti")

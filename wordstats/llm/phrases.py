"""Phrases that belong together, mined from n-grams counted by prefix-free parsing.

Texts are cut into overlapping chunks wherever three neighbouring words hash to
a trigger, so that equal passages are cut alike wherever they stand. The
distinct chunks and their frequencies are smaller than a corpus full of copies,
and n-grams are counted in each distinct chunk once, times its frequency. Chunks
overlap by as many words as an n-gram can reach over a cut, and an n-gram
belongs to the chunk that owns its first word, so it counts once.

Few n-grams are frequent. Hashed ones are counted first, which is cheap and can
only count too many. Where all hashes inside a phrase are frequent, the phrase
itself is counted, exactly. Tasks look hashes up in filters of limited size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.llm.store import stored
from wordstats.operators.ranking import top_n_per_group

MAX_WORDS = 4
OVERLAP = MAX_WORDS - 1
#: One place in so many is a trigger.
PERIOD = 32
MIN_COUNT = 30
TOP_PHRASES = 2000
#: A phrase is dropped if a longer one around it has at least this share of its count, in percent.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
#: No word has these characters. The first stands between two pieces of a text, the second after each chunk.
BREAK, END = b",", b"."
#: Every byte that ends a piece becomes a break, capital letters small ones.
PIECE_BYTES = bytes(44 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Chunks that a task holds before it hands them on, and bytes of chunks that it counts at once.
HELD_CHUNKS = 100_000
BLOCK_BYTES = 8_000_000
HELD_HASHES = 4_000_000
#: Bits in a filter for each frequent n-gram, and the most and fewest bits of a filter, as powers of two.
BITS_EACH, MOST_BITS, FEWEST_BITS = 32, 28, 16
BLOCK_BITS = 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Numbers words in the order in which they first come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashes(self) -> np.ndarray:
        """Each numbered word's checksum, never 0, and 0 for breaks and ends."""
        found = np.fromiter(map(crc32, self), np.uint64, len(self)) | np.uint64(1 << 32)
        for word in (BREAK, END):
            if word in self:
                found[self[word]] = 0
        return found


def text_words(text: bytes) -> list[bytes]:
    """The words of a text in lower case, with breaks between its pieces."""
    return text.translate(PIECE_BYTES).replace(BREAK, b" , ").split()


def cut_chunks(words: list[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Overlapping chunks of a text, and whether another one follows."""
    start = 0
    if len(words) > OVERLAP:
        h = np.fromiter(map(crc32, words), np.uint64, len(words))
        for cut in np.flatnonzero((h[:-2] + h[1:-1] * np.uint64(3) + h[2:] * np.uint64(5)) % np.uint64(PERIOD) == 0).tolist():
            if cut:
                yield b" ".join(words[start : cut + OVERLAP]), True
                start = cut
    if words:
        yield b" ".join(words[start:]), False


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """The distinct chunks of each language: ``chunk``, whether it ``continues`` in another, and its ``copies``."""
    columns = ["lang", "chunk", "continues", "copies"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.update((lang, *chunk) for chunk in cut_chunks(text_words(text)))
                if len(counts) > HELD_CHUNKS:
                    yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=columns)
                    counts.clear()
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=columns)

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    parsed = texts.mapInPandas(parse, "lang string, chunk binary, continues boolean, copies long")
    return parsed.groupBy("lang", "chunk", "continues").agg(F.sum("copies").alias("copies"))


class Block:
    """The words of many chunks in a row, each chunk with an end after it.

    ``numbers`` are those of the words, ``weights`` how often what starts at
    each word counts: 0 at breaks and in the overlap that the next chunk owns.
    """

    def __init__(self, chunks: pd.DataFrame):
        known = Numbers()
        self.words = b" ".join(part for chunk in chunks["chunk"] for part in (chunk, END)).split()
        self.numbers = known.of(self.words)
        self.size = len(known)
        self.hashes = known.hashes()[self.numbers]
        ends = np.flatnonzero(self.numbers == known[END])
        lengths = np.diff(ends, prepend=-1)
        self.weights = np.repeat(chunks["copies"].to_numpy(), lengths)
        for k in range(1, OVERLAP + 1):
            self.weights[ends[chunks["continues"].to_numpy(bool)] - k] = 0
        self.weights[self.hashes == 0] = 0
        codes, self.names = pd.factorize(chunks["lang"])
        self.langs = np.repeat(codes, lengths)

    def starts(self, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of one word, of two and so on: where they can start, and their hashes there.

        A phrase is left out when a filter lacks it or what is inside it.
        """
        seeds = np.array([crc32(name.encode()) for name in self.names], np.uint64)
        grams = seeds[self.langs]
        found = self.hashes != 0
        for size in range(1, MAX_WORDS + 1):
            if size > 1:
                grams, found = grams[:-1], found[:-1] & found[1:]
            grams = (grams + self.hashes[size - 1 :]) * MIX
            grams ^= grams >> np.uint64(29)
            if size in filters:
                at = np.flatnonzero(found)
                places = grams[at] & np.uint64(8 * len(filters[size]) - 1)
                found[at] = filters[size][places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1
            at = np.flatnonzero(found & (self.weights[: len(found)] > 0))
            yield at, grams[at]

    def phrases(self, at: np.ndarray, size: int) -> pd.DataFrame:
        """The distinct phrases of ``size`` words that start at these places, with their counts."""
        codes = self.langs[at]
        for k in range(size):
            codes, _ = pd.factorize(codes * self.size + self.numbers[at + k])
        first = np.zeros(codes.max(initial=-1) + 1, np.int64)
        first[codes[::-1]] = at[::-1]
        counts = np.zeros(len(first), np.int64)
        np.add.at(counts, codes, self.weights[at])
        phrases = [b" ".join(self.words[i : i + size]) for i in first.tolist()]
        return pd.DataFrame({"lang": self.names[self.langs[first]], "phrase": phrases, "size": size, "a": counts})


def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
    """A task's chunks in blocks of limited size."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch["chunk"].map(len).sum()
        if held > BLOCK_BYTES:
            yield Block(pd.concat(waiting))
            waiting, held = [], 0
    if held:
        yield Block(pd.concat(waiting))


def hashed_filter(chunks: DataFrame, size: int, filters: dict, min_count: int) -> bytes:
    """A filter that has every phrase of ``size`` words with at least ``min_count`` occurrences, and few others.

    It is a set of bits, those of the phrases' hashes on. Its size follows the
    number of phrases up to a fixed most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shorter = {k: np.frombuffer(f.value, np.uint8) for k, f in filters.items()}
        waiting, held = [], 0
        for block in read_blocks(batches):
            at, grams = list(block.starts(shorter))[size - 1]
            waiting.append(pd.DataFrame({"gram": grams.view(np.int64), "n": block.weights[at]}).groupby("gram", sort=False, as_index=False).sum())
            held += len(waiting[-1])
            if held > HELD_HASHES:
                yield pd.concat(waiting).groupby("gram", sort=False, as_index=False).sum()
                waiting, held = [], 0
        if waiting:
            yield pd.concat(waiting).groupby("gram", sort=False, as_index=False).sum()

    counted = chunks.mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = stored(counted.where(F.col("n") >= min_count).select("gram"), "phrases")
    bits = 1 << min(MOST_BITS, max(FEWEST_BITS, (grams.count() * BITS_EACH).bit_length()))

    def pack(places: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros(BLOCK_BITS, np.uint8)
        block[places["place"] % BLOCK_BITS] = 1
        return pd.DataFrame({"block": [places["place"].iloc[0] // BLOCK_BITS], "bits": [np.packbits(block, bitorder="little").tobytes()]})

    places = grams.select(F.col("gram").bitwiseAND(F.lit(bits - 1)).alias("place")).distinct()
    blocks = places.groupBy(F.floor(F.col("place") / BLOCK_BITS)).applyInPandas(pack, "block long, bits binary")
    whole = bytearray(bits // 8)
    for row in blocks.toLocalIterator():
        at = row.block * (BLOCK_BITS // 8)
        whole[at : at + BLOCK_BITS // 8] = row.bits
    return bytes(whole)


def count_phrases(chunks: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of one to ``MAX_WORDS`` words with at least ``min_count`` occurrences in its language.

    Columns are ``lang``, ``phrase``, ``size`` and ``a``, the count. A row of
    size 0 has the number of all words of its language.
    """
    filters = {}
    for size in range(2, MAX_WORDS):
        filters[size] = chunks.sparkSession.sparkContext.broadcast(hashed_filter(chunks, size, filters, min_count))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shorter = {k: np.frombuffer(f.value, np.uint8) for k, f in filters.items()}
        for block in read_blocks(batches):
            for size, (at, _) in enumerate(block.starts(shorter), 1):
                found = block.phrases(at, size)
                yield found
                if size == 1:
                    yield found.groupby("lang", as_index=False)["a"].sum().assign(phrase=b"", size=0)

    counted = chunks.mapInPandas(count, "lang string, phrase binary, size int, a long")
    return (
        counted.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where((F.col("a") >= min_count) | (F.col("size") == 0))
        .withColumn("phrase", F.col("phrase").cast("string"))
    )


def part(first: int | F.Column, length: F.Column) -> F.Column:
    """So many words of a phrase, from the given one on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more, with the counts ``l`` and ``r`` of both parts and the ``score`` at their lowest-scoring cut."""
    counts = phrases.select("lang", "phrase", "a")
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": part(1, F.col("k")), "right": part(F.col("k") + 1, F.col("size") - F.col("k"))})
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"(cast(a as decimal(20,0)) * {SCORE_SCALE}) div (cast(l as decimal(20,0)) + r)"))
    )
    return scored.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "size", "a", "cut.l", "cut.r", "cut.score"
    )


def covered_phrases(phrases: DataFrame, percent: int = COVERED_PERCENT) -> DataFrame:
    """Phrases that nearly always stand inside one longer phrase."""
    inside = phrases.where("size > 2").select(
        "lang", F.col("a").alias("longer"), F.explode(F.expr(
            "filter(flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),"
            " i -> array_join(slice(split(phrase, ' '), i, n), ' ')))), p -> p is not null)"
        )).alias("phrase"),
    )
    longest = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    hundred = F.lit(100).cast("decimal(20,0)")
    return phrases.join(longest, ["lang", "phrase"]).where(hundred * F.col("longer") >= F.lit(percent) * F.col("a").cast("decimal(20,0)")).select("lang", "phrase")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top_n: int = TOP_PHRASES) -> DataFrame:
    """Each language's ``top_n`` phrases of two to four words that hold together best.

    A phrase's score compares its count ``a`` with the counts ``l`` and ``r`` of
    its two parts, at the cut where it is lowest: SCORE_SCALE * a / (l + r),
    rounded down. ``n`` counts all words of the language. Ties go to the higher
    count, then to the phrase that sorts first.

    A null language counts as ``und``. Null and empty texts have no words,
    repeated rows count each, other columns are ignored, and an empty table
    gives no rows.
    """
    chunks = stored(chunk_dictionary(docs), "phrases")
    phrases = stored(count_phrases(chunks, min_count), "phrases")
    totals = phrases.where("size = 0").select("lang", F.col("a").alias("n"))
    kept = weakest_cuts(phrases).join(covered_phrases(phrases), ["lang", "phrase"], "left_anti")
    best = top_n_per_group(kept, ["lang"], [F.col("score").desc(), F.col("a").desc(), F.col("phrase")], top_n)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

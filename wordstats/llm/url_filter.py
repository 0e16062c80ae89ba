"""URL rules answered by a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some others through. When every key
that can be asked is known, those false positives can be listed too: the next
filter holds them, the one after it the listed keys that it lets through by
mistake, and so on until a level has none. The cascade then answers exactly for
every known key, is about as large as the list, and needs no join. Everything
is built from Spark's own functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstats.llm.store import stored

RULES: Mapping[str, str] = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
DEFAULT_VERDICT = "allow"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: 64-bit words as text, number of hashes, and the salt of its hashes."""

    words: str
    n_words: int
    hashes: int
    salt: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(self.salt), F.lit(i), key), F.lit(64 * self.n_words)) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        bits = [F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), F.pmod(p, F.lit(64)).cast("int")) == 1 for p in self.positions(key)]
        return F.expr("true") if not bits else _all(bits)


def _all(conditions: list[Column]) -> Column:
    found = conditions[0]
    for condition in conditions[1:]:
        found = found & condition
    return found


def bloom_level(keys: DataFrame, n_keys: int, false_rate: float, salt: int) -> Level:
    """A filter of ``keys`` that lets about ``false_rate`` of other keys pass."""
    bits = math.ceil(max(1, n_keys) * -math.log(false_rate) / math.log(2) ** 2)
    level = Level("", max(1, math.ceil(bits / 64)), max(1, round(-math.log2(false_rate))), salt)
    set_bits = (
        keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
        .groupBy(F.shiftright("p", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(pmod(p, 64) as int)))").alias("bits"))
    )
    words = dict(set_bits.collect())
    return Level(",".join(str(words.get(i, 0)) for i in range(level.n_words)), level.n_words, level.hashes, salt)


def build_cascade(universe: DataFrame) -> list[Level]:
    """Levels that tell the ``listed`` keys of ``universe`` (``key``, ``listed``) from its others exactly.

    The first filter is sized so that it lets through about as many others as
    there are listed keys; every later one lets through half. What the driver
    holds therefore follows the length of the list, not of the corpus.
    """
    sizes = dict(universe.groupBy("listed").count().collect())
    n_listed, n_others = sizes.get(True, 0), sizes.get(False, 0)
    levels: list[Level] = []
    inside, outside, n_inside = universe.where("listed"), universe.where("not listed"), n_listed
    rate = min(0.5, math.sqrt(0.5) * max(1, n_listed) / max(1, n_others))
    while n_inside:
        levels.append(bloom_level(inside, n_inside, rate, len(levels)))
        inside, outside = outside.where(levels[-1].passes(F.col("key"))), inside
        n_inside, rate = inside.count(), 0.5
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the cascade's universe is listed: decided by the first level that it fails."""
    found = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels), 0, -1):
        found = F.when(~levels[depth - 1].passes(key), F.lit(depth % 2 == 0)).otherwise(found)
    return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], string.ascii_uppercase, string.ascii_lowercase), parts[1]


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest ``rule`` that fits the ``url``, and its ``verdict``.

    A rule is a host and the start of a path. It fits the host itself and its
    subdomains. A URL without a fitting rule, a null one too, gets ``default``
    and a null rule. Columns of ``pages`` with a result's name are replaced;
    repeated rows are judged each.

    A URL can only meet a rule through its own ending of the host and start of
    the path in the shape of some rule, so those are the keys that the cascades
    of each verdict are built over and asked for.
    """
    host, path = split_url(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    shapes = sorted({(len(r.partition("/")[0].split(".")), len(r) - r.index("/")) for r in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    asked = pages.select(F.explode(F.array(*keys)).alias("key")).distinct()
    verdicts = sorted(set(rules.values()))
    listed = {v: F.col("key").isin([r for r in rules if rules[r] == v]) for v in verdicts}
    universe = stored(asked.withColumns({f"is_{i}": listed[v] for i, v in enumerate(verdicts)}), "urls")
    cascades = {v: build_cascade(universe.select("key", F.col(f"is_{i}").alias("listed"))) for i, v in enumerate(verdicts)}

    def answer(key: Column) -> Column:
        verdict = F.lit(None).cast("string")
        for v, levels in cascades.items():
            verdict = F.when(in_cascade(key, levels), F.lit(v)).otherwise(verdict)
        return F.struct(F.length(key).alias("length"), key.alias("rule"), verdict.alias("verdict"))

    fitting = F.filter(F.array(*map(answer, keys)), lambda x: x["verdict"].isNotNull())
    best = F.try_element_at(F.sort_array(fitting, asc=False), F.lit(1))
    return (
        pages.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_best")
    )

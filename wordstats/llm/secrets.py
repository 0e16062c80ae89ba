"""Credentials in texts, told apart by how many owners hold them.

Passwords, keys and tokens are found by their form. A form alone does not say
whether a credential is live: manuals and samples are full of keys that everyone
copies. So every candidate's hash is counted over the whole corpus, by the
repositories and by the owners that hold it. A value that few owners hold looks
live; one that many hold is an example. Everything is built from Spark's own
functions, and tables written on the way hold hashes, never a credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.llm.quality import let
from wordstats.llm.store import stored

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Each kind's pattern. A match has to pass the kind's check in ``passes`` as well.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "opaque": r"[A-Za-z0-9_-]{20,}",
}
#: Kinds that are credentials by their form alone. The others are reported only where they look live.
CERTAIN = ("assign", "access", "hex")
MIN_ASSIGNED = 12
#: A value with more owners than this is a copied example.
MAX_OWNERS = 2

SPAN = "struct<start long, rank int, kind string, end long, owners long, repositories long, live boolean>"


def secret_value(kind: str, match: Column) -> Column:
    """The credential inside a match."""
    return F.regexp_extract(match, ASSIGNED, 1) if kind == "assign" else match


def passes(kind: str, value: Column) -> Column:
    """Whether a value of this kind counts: long enough, and an opaque one mixes digits with letters of both cases."""
    if kind == "assign":
        return F.length(value) >= MIN_ASSIGNED
    if kind == "opaque":
        return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return F.lit(True)


def matches_of(text: Column, kind: str) -> Column:
    """Every match of a kind in order: the characters from the end of the match before it, its own, and its value's hash.

    The hash is null for a match that does not count; its length is still
    needed to place the matches after it.
    """
    pattern = F.lit(PATTERNS[kind])

    def measured(found: Column) -> Column:
        between = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
        return let(between, lambda gaps: F.transform(found, lambda match, i: let(secret_value(kind, match), lambda value: F.struct(
            F.lit(kind).alias("kind"), i.alias("place"), F.get(gaps, i).alias("gap"), F.length(match).alias("length"),
            F.when(passes(kind, value), F.sha2(value, 256)).alias("value"),
        ))))

    none = F.array().cast("array<struct<kind string, place int, gap int, length int, value string>>")
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, measured(found)).otherwise(none))


def holders(candidates: DataFrame) -> DataFrame:
    """How many different ``owners`` and ``repositories`` hold each ``value``.

    Repeats within a repository are merged before the shuffle, so a value that
    stands in a large part of all documents costs no task more than its holders.
    """
    return candidates.where("value is not null").groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository", "owner").alias("repositories")
    )


def find_secrets(docs: DataFrame, owner: Column, repository: Column, max_owners: int = MAX_OWNERS) -> DataFrame:
    """``doc_id`` and its ``spans``: credentials by start and kind, with their owners, repositories and whether they look live.

    ``owner`` and ``repository`` are expressions over the columns of ``docs``;
    a document without an owner counts as one of its own unnamed owner, shared
    by all such documents. Spans count characters and end before ``end``. Spans
    of one kind do not overlap, those of different kinds can. A null or empty
    text has no spans, repeated rows are answered each, and other columns of
    ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    found = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", named(owner).alias("owner"), named(repository).alias("repository"),
            F.concat(*[matches_of(text, kind) for kind in PATTERNS]).alias("matches"),
        ),
        "secrets",
    )
    matches = found.select("row", "owner", "repository", F.inline("matches"))
    before = Window.partitionBy("row", "kind").orderBy("place")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(before)).where("value is not null")
    rank = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    live = F.col("owners") <= max_owners
    spans = (
        placed.join(stored(holders(matches), "secrets"), "value")
        .where(F.col("kind").isin(*CERTAIN) | live)
        .select("row", F.struct((F.col("end") - F.col("length")).alias("start"), rank.alias("rank"), "kind", "end", "owners", "repositories", live.alias("live")).alias("span"))
        .groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("spans"))
    )
    return found.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))

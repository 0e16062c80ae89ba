"""Personal data in texts, and the words beside it that would give it away.

Addresses, numbers and the like are found by their form and are the protected
entities. Removing them is not enough when other words of their documents occur
hardly anywhere else: the corpus then still tells who is meant. For a term and an entity, the
pointwise mutual information of their documents is what the term reveals of the
entity, and the entity's information content is all there is to reveal. Terms
that reveal too large a share are generalised or removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.llm.licenses import WORD_BYTES
from wordstats.llm.store import stored

KINDS = ("email", "ip", "card", "phone")
SECRET, TERM = "secret", "term"
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts only where a run of digits does, so that long runs are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Values assigned to a name for credentials, cloud access keys, and long hexadecimal keys.
CREDENTIAL = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{12,})""", re.ASCII | re.IGNORECASE
)
KEY = re.compile(r"AKIA[A-Z0-9]{14,}|(?<![0-9A-Za-z])[0-9a-f]{32,}(?![0-9A-Za-z])")
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

#: Documents with the same words on either side of their entities, so many each, are copies.
CONTEXT_WORDS = 8
#: Documents without the entity that every term is taken to have besides its own, so that few documents prove less than many.
UNSEEN_DOCUMENTS = 1
#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Words counted in memory before a task hands them on.
COUNTED_WORDS = 500_000
#: Words with their places held in memory before a task hands them on.
PLACED_WORDS = 100_000

SPAN = "struct<kind string, start long, end long, action string>"
MENTION = "struct<kind string, start long, end long, entity string>"


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Personal data by form, as (start, end, kind) in order; matches that fail a check are left out."""
    found = []
    free = 0
    at = text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - len(name) + len(name.rstrip(MAILBOX))
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            found.append((start, host.end(), "email"))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Credentials by form, as (start, end, kind); each place once."""
    places = {m.span(1) for m in CREDENTIAL.finditer(text)}
    places |= {m.span() for m in KEY.finditer(text) if not any(start <= m.start() < end for start, end in places)}
    return [(start, end, SECRET) for start, end in places]


def find_mentions(text: str) -> list[dict]:
    """The entities of a text, personal data and credentials, in order."""
    found = sorted([*find_entities(text), *find_secrets(text)], key=lambda x: (x[0], (*KINDS, SECRET).index(x[2])))
    return [{"kind": kind, "start": start, "end": end, "entity": lowered(text[start:end])} for start, end, kind in found]


def place_words(text: str, mentions: list[dict]) -> tuple[dict[str, list[int]], int]:
    """Where each word of a text starts, without those in its ``mentions``, and a hash of the words around these."""
    words, starts = [], []
    places = defaultdict(list)
    waiting, covered = 0, 0
    for m in WORD.finditer(text):
        start, end = m.span()
        while waiting < len(mentions) and mentions[waiting]["start"] < end:
            covered = max(covered, mentions[waiting]["end"])
            waiting += 1
        if start >= covered:
            word = lowered(m[0])
            places[word].append(start)
            words.append(word)
            starts.append(start)
    around = blake2b(digest_size=8)
    for mention in mentions:
        at = bisect_left(starts, mention["start"])
        around.update(" ".join([*words[max(0, at - CONTEXT_WORDS) : at + CONTEXT_WORDS], "\n"]).encode("utf-8", "surrogatepass"))
    return places, int.from_bytes(around.digest(), signed=True)


def lowered(word: str) -> str:
    """``word`` with A-Z in lower case."""
    return word.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents each ``word`` of the corpus occurs, as ``documents``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(set((text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()))
                if len(seen) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(seen), "documents": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "documents": list(seen.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, documents long")
    return counted.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("documents").alias("documents"))


def possible_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The words of every document with entities that are rare enough to reveal one of them.

    Entities of the same documents form one ``group``, as each word says the
    same of them all; a document with many entities then has few groups. Words
    too common to reveal any entity are dropped before the others are shuffled.
    """
    total = docs.count()
    holders = found.select("doc_id", "context_id", F.explode(F.array_distinct(F.transform("mentions", lambda m: m["entity"]))).alias("entity"))
    entities = (
        holders.groupBy("entity").agg(
            F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("group"), F.count("*").alias("holders"),
            (F.count_distinct("context_id") / F.lit(float(total))).alias("rate"),
        )
        .where(F.col("holders") < total)
        .withColumn("most", F.col("holders") * F.pow("rate", F.lit(GENERALISE_FROM - 1)))
    )
    entities = stored(entities, "disclosure")
    counts = stored(document_counts(docs), "disclosure")
    common = stored(counts.where(F.col("documents") > F.lit(entities.agg(F.max("most")).first()[0] or 0.0)).select("word"), "disclosure")
    groups = stored(holders.join(entities, "entity").select("doc_id", "group", "rate", "most").distinct(), "disclosure")
    words = found.where(F.size("mentions") > 0).select("doc_id", "context_id", F.explode("words").alias("word", "starts"))
    return words.join(common, "word", "left_anti").join(counts, "word").join(groups, "doc_id").where(F.col("documents") <= F.col("most")).drop("most")


def revealing_terms(terms: DataFrame) -> DataFrame:
    """Pairs of ``group`` and ``word`` in which the word gives the group's entities away, with the ``action`` to take.

    How likely a document with the word holds the entity is estimated with
    UNSEEN_DOCUMENTS more documents that do not: a word seen once, with the
    entity, is generalised, and is removed only when more documents agree.
    Copies count once, so they are no more evidence than one text.
    """
    likely = F.col("different") * F.col("both") / (F.col("different") * F.col("documents") + UNSEEN_DOCUMENTS * F.col("both"))
    return (
        terms.groupBy("group", "word", "rate", "documents").agg(F.count("*").alias("both"), F.count_distinct("context_id").alias("different"))
        .withColumn("share", F.log(likely / F.col("rate")) / -F.log("rate"))
        .where(F.col("share") >= GENERALISE_FROM)
        .select("group", "word", F.when(F.col("share") >= REMOVE_FROM, "remove").otherwise("generalise").alias("action"))
    )


def find_disclosures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``spans``: personal data, credentials and revealing terms, by start and kind.

    A term is marked wherever it stands in a document that holds its entity.
    Spans count characters and end before ``end``. Personal data and a
    ``secret`` are to be removed; a ``term`` is to be removed or generalised. A null or empty text
    has no spans. ``doc_id`` is unique, or repeated by exact copies of a row,
    which each get the same spans.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "mentions", "words", "context_id"]
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                mentions = find_mentions(text or "")
                words, context_id = place_words(text, mentions) if mentions else ({}, 0)
                rows.append((doc_id, mentions, words, context_id))
                held += len(words)
                if held > PLACED_WORDS:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = f"doc_id long, mentions array<{MENTION}>, words map<string, array<long>>, context_id long"
    found = stored(docs.select("doc_id", "text").mapInPandas(scan, schema), "disclosure")
    possible = stored(possible_terms(docs, found), "disclosure")
    terms = (
        possible.join(stored(revealing_terms(possible), "disclosure"), ["group", "word"])
        .select("doc_id", F.explode("starts").alias("start"), F.length("word").alias("length"), "action")
        .groupBy("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).agg(F.max("action").alias("action"))
        .groupBy("doc_id").agg(F.collect_list(F.struct(F.lit(TERM).alias("kind"), "start", "end", "action")).alias("terms"))
    )
    base = F.transform("mentions", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), F.lit("remove").alias("action")))
    order = F.array(*map(F.lit, (*KINDS, SECRET, TERM)))
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span"))
    spans = F.concat(base, F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))
    return found.select("doc_id", "mentions").join(terms, "doc_id", "left").select(
        "doc_id", F.transform(F.array_sort(F.transform(spans, place)), lambda s: s["span"]).alias("spans")
    )


def broader(word: str) -> str:
    """What a generalised word is called instead."""
    if any(c.isdigit() for c in word):
        return "[number]" if word.isdigit() else "[code]"
    return "[name]" if word[:1].isupper() else "[rare word]"


def sanitise(docs: DataFrame, disclosures: DataFrame) -> DataFrame:
    """``docs`` without the spans of its ``disclosures``.

    Personal data and credentials leave their kind in the text, a generalised
    term what sort of word it was, and a removed term nothing.
    """

    def stand_in(span: dict, found: str) -> str:
        if span["kind"] != TERM:
            return f"[{span['kind']}]"
        return broader(found) if span["action"] == "generalise" else ""

    def clean(text: str, spans: list) -> str:
        parts, at = [], 0
        for span in spans:
            if span["start"] >= at:
                parts += [text[at : span["start"]], stand_in(span, text[span["start"] : span["end"]])]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else clean(t, s) for t, s in zip(texts, spans, strict=True)])

    joined = docs.join(disclosures.select("doc_id", F.col("spans").alias("_spans")).distinct(), "doc_id", "left")
    return joined.withColumn("text", cleaned("text", "_spans")).select(*docs.columns)

"""Quality rules: importance of a text for a trusted target, by hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets are estimated, one from trusted documents and one
from the whole corpus; a document's score is the mean over its n-grams of the
logarithm of their ratio. Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
#: Added to every bucket's count in the corpus.
SMOOTHING = 1.0
#: The trusted documents' shares start from this many n-grams spread like the corpus, so that few trusted
#: documents say little, and good texts unlike them are not rejected for it.
PRIOR_NGRAMS = 100_000
#: Texts whose mean log-likelihood ratio is lower are rejected.
MIN_SCORE = -0.1
#: At most so many trusted documents are read for the target, those with the smallest hashed ids.
MAX_TRUSTED = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The bucket of every word and of every pair of neighbouring words, from the words' hashes."""
    following = F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0)))
    pairs = F.transform(following, lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(buckets)).cast("int"))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int")), pairs)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a window of five that occurs twice or more in the text, the first time included."""
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]),
    )

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, k: _same(x, F.get(p, k - 1)) | _same(x, F.get(p, k + 1))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.get(s, k + 1) - x)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _same(x: Column, other: Column) -> Column:
    return F.coalesce(x["w"] == other["w"], F.lit(False))


def importance_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, the log of its share in the trusted documents over its share in all of ``docs``.

    ``trusted`` names trusted documents by ``doc_id``; at most ``MAX_TRUSTED``
    of them are read. The corpus's counts cover every document.
    """
    ids = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("trusted", F.lit(1))), "doc_id", "left")
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    counts = (
        marked.select("trusted", F.explode(let(hashes, lambda h: ngram_buckets(h, buckets))).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    )
    found = {row.bucket: (row.n_trusted, row.n) for row in counts.collect()}
    n_trusted, n = (sum(c[k] for c in found.values()) for k in (0, 1))

    def weight(trusted_count: int, count: int) -> float:
        share = (count + SMOOTHING) / (n + SMOOTHING * buckets)
        return round(math.log((trusted_count / share + PRIOR_NGRAMS) / (n_trusted + PRIOR_NGRAMS)), 4)

    return [weight(*found.get(b, (0, 0))) for b in range(buckets)]


def judge_documents(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, min_score: float = MIN_SCORE) -> DataFrame:
    """Measures and verdict for every document, beside its own columns.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``, markup
    characters; ``n_dup_lines``, lines equal to an earlier one;
    ``n_repeat_words``, words in repeated windows of five; ``score``, the mean
    log-likelihood ratio; ``base_failed`` for a text that is too short or
    mostly repetition; ``kept`` for one that is neither and scores
    ``min_score`` or more.

    A null or empty text has no words, a null score, and is not kept. Columns
    of ``docs`` with one of these names are replaced. Repeated rows are judged
    each; with no trusted documents every score is 0, and with few of them all
    scores are close to it, so that only the rules decide.
    """
    weights = F.split(F.lit(",".join(map(str, importance_weights(docs, trusted, buckets)))), ",").cast("array<double>")

    def score(hashes: Column) -> Column:
        return let(
            ngram_buckets(hashes, buckets),
            lambda b: F.aggregate(b, F.lit(0.0), lambda total, x: total + F.get(weights, x)) / F.nullif(F.size(b), F.lit(0)),
        )

    text = F.coalesce("text", F.lit(""))
    measures = let(
        words_of(text),
        lambda w: let(
            F.transform(w, lambda x: F.xxhash64(x)),
            lambda h: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(h).cast("long").alias("n_repeat_words"),
                score(h).alias("score"),
            ),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    return (
        docs.withColumns({
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "_measures": measures,
        })
        .withColumns({c: F.col("_measures")[c] for c in ("n_words", "word_chars", "n_repeat_words", "score")})
        .drop("_measures")
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("score") >= min_score, F.lit(False)))
    )


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Documents labelled as of good quality and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")

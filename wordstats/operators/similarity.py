"""Pairs of communities with similar word use in the same year.

Each (year, subreddit) group is a vector of word occurrences; two groups are
similar when the cosine of their vectors is at least ``min_cosine``.
Comparing whole vocabularies of every pair of groups, or every pair of groups
sharing some word, explodes on common words. Instead whole vocabularies are
looked up only for pairs that can be similar, which is exact:

1. Scale each vector to unit length.
2. Fold it into a fixed number of features: the heaviest words of the year
   have one each, the others share the rest by their hash. A feature's weight
   is the norm of its words.
3. By Cauchy-Schwarz the dot product of two folded vectors is never below
   that of the vectors themselves. So pairs whose folded vectors stay below
   ``min_cosine`` are dropped. Groups are compared in blocks, each pair of
   blocks in a task of its own, whose size does not depend on how many
   comments or words the groups have.
4. Each remaining pair's cosine is computed exactly from all shared words
   and kept if it reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.operators.counts import word_counts
from wordstats.operators.ranking import top_n_per_group
from wordstats.storage import materialize

# Slack on the folded dot products, which are summed in single precision, so rounding never drops a true pair.
_FOLDED_SLACK = 1e-3

# Features of the heaviest words of a year, one word each, and features that all other words share.
OWN_FEATURES = 4096
SHARED_FEATURES = 4096
# Groups compared with one another, or with another block, in one task.
BLOCK = 512


def unit_vectors(normalized: DataFrame) -> DataFrame:
    """(year, subreddit, word, w): occurrences scaled so each group's vector has length 1."""
    counts = materialize(word_counts(normalized))
    norms = materialize(
        counts.groupBy("year", "subreddit").agg(
            F.sqrt(F.sum(F.pow(F.col("occurrences").cast("double"), F.lit(2.0)))).alias("_norm")
        )
    )
    return counts.join(norms, ["year", "subreddit"]).select(
        "year", "subreddit", "word", (F.col("occurrences") / F.col("_norm")).alias("w")
    )


def folded_vectors(vectors: DataFrame, own: int = OWN_FEATURES, shared: int = SHARED_FEATURES) -> DataFrame:
    """(year, subreddit, features, weights): each group's vector over ``own + shared`` features, without zeros."""
    square = F.sum(F.col("w") * F.col("w"))
    heavy = top_n_per_group(
        vectors.groupBy("year", "word").agg(square.alias("_square")), ["year"], [F.col("_square").desc(), F.col("word")], own
    )
    heavy = materialize(heavy.select("year", "word", (F.col("rank") - 1).alias("_own")))
    feature = F.coalesce("_own", F.lit(own) + F.pmod(F.xxhash64("word"), F.lit(shared)).cast("int"))
    folded = vectors.join(heavy, ["year", "word"], "left").groupBy("year", "subreddit", feature.alias("feature")).agg(
        F.sqrt(square).cast("float").alias("weight")
    )
    entries = F.collect_list(F.struct("feature", "weight"))
    return folded.groupBy("year", "subreddit").agg(entries.alias("_entries")).select(
        "year", "subreddit", F.col("_entries.feature").alias("features"), F.col("_entries.weight").alias("weights")
    )


def candidate_pairs(
    vectors: DataFrame, min_cosine: float, own: int = OWN_FEATURES, shared: int = SHARED_FEATURES, block: int = BLOCK
) -> DataFrame:
    """(year, a, b) pairs, a < b, that may reach ``min_cosine``."""
    import numpy as np
    import pandas as pd

    folded = materialize(folded_vectors(vectors, own, shared))
    blocks = folded.groupBy("year").agg(F.ceil(F.count("*") / F.lit(block)).cast("int").alias("_blocks"))
    placed = folded.join(F.broadcast(blocks), "year").withColumn("_block", F.pmod(F.xxhash64("subreddit"), "_blocks").cast("int"))
    # Every two blocks meet once, and each meets itself.
    dealt = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        "year", "subreddit", "features", "weights", "_block",
        F.least("_block", "_other").alias("_first"), F.greatest("_block", "_other").alias("_second"),
    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        def side(rows):
            matrix = np.zeros((len(rows), own + shared), dtype=np.float32)
            for i, (features, weights) in enumerate(zip(rows["features"], rows["weights"])):
                matrix[i, features] = weights
            return rows["subreddit"].to_numpy(), matrix

        first, second = cell["_first"].iloc[0], cell["_second"].iloc[0]
        names, matrix = side(cell[cell["_block"] == first])
        others, other = (names, matrix) if first == second else side(cell[cell["_block"] == second])
        near = matrix @ other.T >= min_cosine - _FOLDED_SLACK
        i, j = np.nonzero(np.triu(near, 1) if first == second else near)
        return pd.DataFrame({"year": cell["year"].iloc[0], "one": names[i], "two": others[j]})

    pairs = dealt.groupBy("year", "_first", "_second").applyInPandas(compare, "year int, one string, two string")
    return pairs.select("year", F.least("one", "two").alias("a"), F.greatest("one", "two").alias("b"))


def subreddit_similarity(normalized: DataFrame, min_cosine: float = 0.5) -> DataFrame:
    """(year, subreddit_a, subreddit_b, cosine) for every pair with cosine >= min_cosine."""
    if min_cosine <= 0:
        raise ValueError("min_cosine must be positive, as groups without a shared word are not looked at")
    vectors = unit_vectors(normalized)
    candidates = materialize(candidate_pairs(vectors, min_cosine))
    # Only the words of groups in some candidate pair are shuffled from here on.
    paired = candidates.select("year", F.explode(F.array("a", "b")).alias("subreddit")).distinct()
    vectors = vectors.join(paired, ["year", "subreddit"], "left_semi")
    sizes = vectors.groupBy("year", "subreddit").agg(F.count("*").alias("_size"))
    # Walk the smaller vocabulary of each pair and look its words up in the other group.
    oriented = (
        candidates.join(sizes.select("year", F.col("subreddit").alias("a"), F.col("_size").alias("_sa")), ["year", "a"])
        .join(sizes.select("year", F.col("subreddit").alias("b"), F.col("_size").alias("_sb")), ["year", "b"])
        .select(
            "year", "a", "b",
            F.when(F.col("_sa") <= F.col("_sb"), F.col("a")).otherwise(F.col("b")).alias("_small"),
            F.when(F.col("_sa") <= F.col("_sb"), F.col("b")).otherwise(F.col("a")).alias("_large"),
        )
    )
    small_side = oriented.join(
        vectors.select("year", F.col("subreddit").alias("_small"), "word", F.col("w").alias("_ws")),
        ["year", "_small"],
    )
    shared = small_side.join(
        vectors.select("year", F.col("subreddit").alias("_large"), "word", F.col("w").alias("_wl")),
        ["year", "_large", "word"],
    )
    cosines = shared.groupBy("year", "a", "b").agg(F.sum(F.col("_ws") * F.col("_wl")).alias("cosine"))
    return cosines.where(F.col("cosine") >= min_cosine).select(
        "year", F.col("a").alias("subreddit_a"), F.col("b").alias("subreddit_b"), "cosine"
    )


# DuckDB statement of the same pairs by brute force over a ``raw_comments``
# view, for tests: every pair of groups sharing a word, then the threshold.
def similarity_sql(valid_comments_sql: str, min_cosine: float = 0.5) -> str:
    return valid_comments_sql + f""", wc AS (
  SELECT year, subreddit, word, count(*) AS occurrences
  FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid) GROUP BY year, subreddit, word
), norms AS (
  SELECT year, subreddit, sqrt(sum(occurrences * occurrences)) AS norm FROM wc GROUP BY year, subreddit
), unit AS (
  SELECT year, subreddit, word, occurrences / norm AS w FROM wc JOIN norms USING (year, subreddit)
)
SELECT a.year, a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, sum(a.w * b.w) AS cosine
FROM unit a JOIN unit b ON a.year = b.year AND a.word = b.word AND a.subreddit < b.subreddit
GROUP BY a.year, a.subreddit, b.subreddit
HAVING sum(a.w * b.w) >= {min_cosine}"""

"""Approximate statistics from fixed-size, mergeable sketches.

Each aggregate keeps a sketch of bounded size per group (DataSketches
frequent-items, HLL and KLL sketches built into Spark), so memory per group
does not grow with the group's vocabulary or comment count, and partial
sketches from different tasks or batches merge exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.operators.counts import GROUP_KEYS
from wordstats.operators.ranking import top_n_per_group

# Items each frequent-items sketch tracks. The estimate of any count is then
# off by at most about 3.5 / ITEMS_TRACKED of the group's token total.
ITEMS_TRACKED = 4096

# log2 of the HLL sketch's bucket count: a relative standard error near 0.8%.
HLL_LG_K = 14

# KLL sketch size parameter: normalized rank error near 0.33% at k = 800.
KLL_K = 800


def approx_top_words_per_group(normalized: DataFrame, top_n: int = 10, items_tracked: int = ITEMS_TRACKED) -> DataFrame:
    """Per group, at most top_n frequent words with estimated counts from a frequent-items sketch."""
    words = normalized.select(*GROUP_KEYS, F.explode("tokens").alias("word"))
    sketched = words.groupBy(*GROUP_KEYS).agg(
        F.expr(f"approx_top_k(word, {max(int(top_n), 1)}, {int(items_tracked)})").alias("_top")
    )
    items = sketched.select(*GROUP_KEYS, F.explode("_top").alias("_item")).select(
        *GROUP_KEYS, F.col("_item.item").alias("word"), F.col("_item.count").cast("bigint").alias("est_occurrences")
    )
    ranked = top_n_per_group(items, GROUP_KEYS, [F.col("est_occurrences").desc(), F.col("word").asc()], top_n)
    return ranked.select(*GROUP_KEYS, "word", "est_occurrences", "rank")


def vocabulary_sketches(normalized: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group: exact comment count and an HLL sketch of its words, mergeable across batches."""
    words = normalized.select(*GROUP_KEYS, F.posexplode("tokens").alias("_pos", "word"))
    return words.groupBy(*GROUP_KEYS).agg(
        F.count(F.when(F.col("_pos") == 0, 1)).alias("comments"), F.hll_sketch_agg("word", lg_k).alias("word_sketch")
    )


def merge_vocabulary_sketches(sketches: DataFrame) -> DataFrame:
    """Merge per-batch rows of :func:`vocabulary_sketches` into one row per group."""
    return sketches.groupBy(*GROUP_KEYS).agg(
        F.sum("comments").alias("comments"), F.hll_union_agg("word_sketch", True).alias("word_sketch")
    )


def approx_vocabulary_size(normalized: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group: exact comment count and the estimated number of distinct words."""
    sketches = vocabulary_sketches(normalized, lg_k)
    return sketches.select(
        *GROUP_KEYS,
        "comments",
        F.round(F.hll_sketch_estimate("word_sketch")).cast("bigint").alias("est_distinct_words"),
    )


def approx_score_quantiles(normalized: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per group: n scores (NaN left out) with approximate median and 90th percentile."""
    scores = normalized.where(~F.isnan("score"))
    sketched = scores.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n"), F.kll_sketch_agg_double("score", k).alias("_sketch")
    )
    return sketched.select(
        *GROUP_KEYS,
        "n",
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("_sketch", F.lit(0.9)).alias("p90"),
    )


def sample_comments(raw: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A sample of about ``fraction`` of the comments, by a seeded hash of their id (of their body without one).

    The same comments are taken however the input is partitioned.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    place = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("comment_id", "body")), F.lit(1 << 20))
    return raw.where(place < F.lit(round(fraction * (1 << 20))))

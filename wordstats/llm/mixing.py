"""Mixing the sources of a corpus to target weights, down a tree of domains, languages and sources.

A budget of tokens flows from the root to the leaves. Every node splits its
budget among its children by weight. A child that has too little text takes
what it has, and its siblings share the shortage by weight; only when a whole
family is short does the shortage reach the family's own siblings. Each leaf
then reads its documents in seeded random order, epoch after epoch, until its
budget is spent. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.llm.store import stored

LEVELS = ("domain", "lang", "source")
#: Target weights by level and name; children that are not listed weigh DEFAULT_WEIGHT each.
WEIGHTS: Mapping[str, Mapping[str, float]] = {
    "domain": {"long-form": 0.6, "short-form": 0.4},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1},
}
DEFAULT_WEIGHT = 0.05
LONG_FORM_CHARS = 3000
#: A leaf's documents are summed in 2 ** (64 - BUCKET_SHIFT) ranges of their order, so no task sorts a whole leaf.
BUCKET_SHIFT = 52


def with_domain(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``domain``; where they have none, by the length of the text: long-form or short-form."""
    if "domain" in docs.columns:
        return docs
    long_form = F.coalesce(F.length("text") >= LONG_FORM_CHARS, F.lit(False))
    return docs.withColumn("domain", F.when(long_form, "long-form").otherwise("short-form"))


def token_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: list[str], name: Column) -> DataFrame:
    """Split each parent's ``_budget`` among its ``nodes`` by ``_weight``, none above its ``_capacity``.

    Children fill up in the order of capacity to weight. Those that cannot
    take their share are full; the others share what is left by weight.
    """
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    by_fullness = family.orderBy(F.col("_capacity") / F.col("_weight"), name)
    taken = F.coalesce(F.sum("_capacity").over(by_fullness.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    waiting = F.sum("_weight").over(by_fullness.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.withColumn("_level", (F.col("_budget") - taken) / waiting)
        .withColumn("_full", F.col("_capacity") <= F.col("_weight") * F.col("_level"))
        .withColumn("_share", F.max(F.when(~F.col("_full"), F.col("_level"))).over(family) * F.col("_weight"))
        .withColumn("_budget", F.when(F.col("_full"), F.col("_capacity")).otherwise(F.col("_share")))
        .drop("_level", "_full", "_share", "_weight", "_capacity")
    )


def leaf_budgets(
    leaves: DataFrame, paths: list[str], levels: tuple[str, ...], weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int
) -> DataFrame:
    """Token budget of every leaf: its ``paths`` columns, ``_tokens`` and ``_budget``."""
    budgets = leaves.agg((F.sum("_tokens") * min(budget_share, max_epochs)).cast("double").alias("_budget"))
    for depth, level in enumerate(levels):
        parent, path = paths[:depth], paths[: depth + 1]
        weight = F.coalesce(_weight_of(paths[depth], weights.get(level, {})), F.lit(DEFAULT_WEIGHT))
        nodes = leaves.groupBy(*path).agg((F.sum("_tokens") * max_epochs).cast("double").alias("_capacity")).withColumn("_weight", weight)
        nodes = nodes.join(budgets, parent) if parent else nodes.join(F.broadcast(budgets), F.lit(True))
        budgets = share_budget(nodes, parent, F.col(paths[depth]))
    return leaves.join(budgets, paths)


def _weight_of(column: str, weights: Mapping[str, float]) -> Column:
    found = F.lit(None).cast("double")
    for name, weight in weights.items():
        found = F.when(F.col(column) == name, F.lit(float(weight))).otherwise(found)
    return found


def mix_sources(
    docs: DataFrame,
    levels: tuple[str, ...] = LEVELS,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    min_epochs: int = 0,
) -> DataFrame:
    """The rows of ``docs`` that the mixture reads, once per ``epoch`` (from 1) in which it reads them.

    The budget is ``budget_share`` of the tokens in ``docs``; no leaf is read
    more than ``max_epochs`` times. Every leaf is read ``min_epochs`` times at
    least, even where that exceeds its budget. A leaf's last epoch is a prefix of its
    seeded order and ends at the document nearest to the budget. Null names are
    a leaf of their own. Documents without words take no budget, and a leaf
    with no others gives nothing. Repeated rows are read together. A column
    ``epoch`` of ``docs`` is replaced.
    """
    paths = [f"_path{i}" for i in range(len(levels))]
    docs = docs.drop("epoch").withColumns({p: F.coalesce(F.col(c).cast("string"), F.lit("")) for p, c in zip(paths, levels, strict=True)})
    measured = stored(docs.select(*paths, "doc_id", token_count(F.col("text")).alias("_tokens")), "mixing")
    leaves = stored(measured.groupBy(*paths).agg(F.sum("_tokens").alias("_tokens")).where("_tokens > 0"), "mixing")
    budgets = leaf_budgets(leaves, paths, levels, weights, budget_share, max_epochs)
    budgets = budgets.withColumn("_budget", F.greatest("_budget", F.col("_tokens") * F.lit(float(min_epochs))))
    passes = F.floor(F.col("_budget") / F.col("_tokens") + 1e-9)
    plans = stored(budgets.select(*paths, passes.alias("_passes"), (F.col("_budget") - passes * F.col("_tokens")).alias("_rest")), "mixing")

    place = F.xxhash64(F.lit(seed), "_passes", "doc_id")
    ordered = measured.join(plans, paths).select(*paths, "_rest", "_tokens", place.alias("_place"), F.shiftright(place, BUCKET_SHIFT).alias("_bucket"))
    running = Window.partitionBy(*paths).orderBy("_bucket")
    edges = stored(
        ordered.groupBy(*paths, "_rest", "_bucket").agg(F.sum("_tokens").alias("_sum"))
        .withColumn("_before", F.sum("_sum").over(running) - F.col("_sum"))
        .where("_before <= _rest and _before + _sum > _rest")
        .select(*paths, "_bucket", "_before"),
        "mixing",
    )
    reached = F.col("_before") + F.sum("_tokens").over(Window.partitionBy(*paths).orderBy("_place")) - F.col("_tokens") / 2
    last = (
        ordered.join(edges, [*paths, "_bucket"]).withColumn("_reached", reached)
        .groupBy(*paths, F.col("_bucket").alias("_edge")).agg(F.max(F.when(F.col("_reached") <= F.col("_rest"), F.col("_place"))).alias("_last"))
    )
    plans = stored(plans.join(last, paths, "left"), "mixing")
    in_prefix = (F.shiftright(place, BUCKET_SHIFT) < F.col("_edge")) | (place <= F.col("_last"))
    epochs = (F.col("_passes") + F.coalesce(in_prefix, F.lit(False)).cast("int")).cast("int")
    return (
        docs.join(plans, paths).withColumn("_epochs", epochs).where("_epochs > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), "_epochs")))
        .drop(*paths, "_passes", "_rest", "_edge", "_last", "_epochs")
    )

"""Top-N per group and the report's total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longest list for which Spark cuts groups before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
PARTIAL_LIMIT = 1000
# Parts that a group is first cut in for longer lists.
GROUP_PARTS = 64


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    top_n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number the rows of each group in ``order`` from 1 and keep the first ``top_n``.

    ``rank`` is a row number: ties are broken by the later sort columns, and
    a group never exceeds ``top_n`` rows. ``top_n <= 0`` keeps nothing.
    Filtering a ``row_number`` directly lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most
    ``top_n`` rows per group even when one group is very large. Spark does so
    up to a limit of its own; for longer lists each group is first cut in parts.
    """
    if top_n > PARTIAL_LIMIT:
        part = Window.partitionBy(*keys, F.pmod(F.xxhash64(*df.columns), F.lit(GROUP_PARTS))).orderBy(*order)
        df = df.withColumn("_place_in_part", F.row_number().over(part)).where(F.col("_place_in_part") <= F.lit(int(top_n)))
        df = df.drop("_place_in_part")
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.where(F.col(rank_col) <= F.lit(int(top_n)))


def by_count_then_word(count_col: str = "occurrences", word_col: str = "word") -> list[Column]:
    """Count descending, then word ascending by code point."""
    return [F.col(count_col).desc(), F.col(word_col).asc()]


def with_report_position(report: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place in year, subreddit, rank, word order.

    Within a group ranks are 1..k, so a row's position is the number of
    report rows in earlier groups plus its rank. The counts per group are
    prefix-summed per year, and the per-year totals over the few distinct
    years, so no step ever holds the report rows in one task.
    """
    sizes = report.groupBy("year", "subreddit").agg(F.count("*").alias("_rows"))
    in_year = Window.partitionBy("year").orderBy("subreddit").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before_in_year", F.coalesce(F.sum("_rows").over(in_year), F.lit(0)))
    years = sizes.groupBy("year").agg(F.sum("_rows").alias("_year_rows"))
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    years = years.select("year", F.coalesce(F.sum("_year_rows").over(earlier), F.lit(0)).alias("_before_year"))
    offsets = sizes.join(years, "year").select(
        "year", "subreddit", (F.col("_before_year") + F.col("_before_in_year")).alias("_offset")
    )
    positioned = report.join(offsets, ["year", "subreddit"])
    return positioned.withColumn("position", (F.col("_offset") + F.col("rank")).cast("bigint")).drop("_offset")


def rank_with_group_row(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    measures: dict[str, Column],
    order: Sequence[Column],
    top_n: int,
) -> DataFrame:
    """Rank items within groups and attach group-level measures, in one aggregate and one window.

    ``measures`` are aggregate expressions evaluated both per (group, item)
    and per group, through grouping sets. The group's row sorts before its
    items, the window keeps it plus ``top_n`` items (a partial
    ``WindowGroupLimit`` bounds each task's rows per group), and every kept
    item row gets the group row's values as ``group_<name>``. No join, so the
    input is read once; no window ever holds a group's full item list.
    """
    sets = rows.groupingSets([[*keys, item], list(keys)], *keys, item).agg(
        *[expr.alias(name) for name, expr in measures.items()], F.grouping_id().alias("_set")
    )
    kept = top_n_per_group(sets, keys, [F.col("_set").desc(), *order], int(top_n) + 1, rank_col="_place")
    group_row = F.col("_set") > 0
    whole_group = Window.partitionBy(*keys)
    spread = [F.max(F.when(group_row, F.col(name))).over(whole_group).alias(f"group_{name}") for name in measures]
    with_group = kept.select(*keys, item, *measures, "_set", (F.col("_place") - 1).alias("rank"), *spread)
    return with_group.where(~group_row).drop("_set")

"""Changes of comments next to what readers saw at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.storage import materialize

#: A comment's history is read in slices of this many seconds, so that one with very many events is spread over tasks.
SLICE_SECONDS = 86_400


def lesser(a: Column, b: Column) -> Column:
    """The smaller of two values, null if either is missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def best_two(rows: DataFrame, group: list[str], order: list[str], seen: str = "seen") -> DataFrame:
    """Adds the largest and the second largest ``seen`` up to each row of a group, ``best`` and ``second``.

    The second largest is the largest of all that were beaten: of every value
    and the best before it, the smaller one.
    """
    ordered = Window.partitionBy(*group).orderBy(*order)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("beaten", lesser(F.col(seen), F.max(seen).over(earlier)))
    return rows.withColumns({"best": F.max(seen).over(so_far), "second": F.max("beaten").over(so_far)}).drop("beaten")


def edits_on_stale_text(events: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Every edit and deletion with the version of its comment that was shown when it happened.

    Shown is the highest version among the comment's other events that had
    arrived by then, the last to arrive if there are several. ``is_stale`` tells
    whether that is older than the version before the change, or nothing.

    Arrivals and changes are laid in one line of time per comment, and every
    change takes the best arrival before it; nothing is paired with anything
    else. An event can reach the table at the very time it happened, so each row
    knows the two best arrivals and takes the second if the first is itself.
    Each slice of a comment's history is read on its own, and what the slices
    before it had is added from one row for each.

    Redelivered copies of an event count once.
    """
    events = materialize(events.dropDuplicates(["event_id"]), "history")
    arrivals = events.select(
        "comment_id", F.col("arrived_at").alias("at"), F.lit(0).alias("turn"), F.lit(None).cast("bigint").alias("event_id"),
        F.struct("version", "arrived_at", "event_id").alias("seen"),
    )
    changes = events.where(F.col("op").isin("edit", "delete")).select(
        "comment_id", F.col("event_time").alias("at"), F.lit(1), "event_id", F.lit(None)
    )
    line = arrivals.union(changes).withColumn("slice", F.floor(F.unix_micros("at") / (slice_seconds * 1_000_000)))
    line = materialize(best_two(line, ["comment_id", "slice"], ["at", "turn"]), "history")

    slices = line.groupBy("comment_id", "slice").agg(F.max("best").alias("best"), F.max("second").alias("second"))
    ordered = Window.partitionBy("comment_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("beaten", F.greatest("second", lesser(F.col("best"), F.max("best").over(ordered))))
    carried = slices.select(
        "comment_id", "slice", F.max("best").over(ordered).alias("carried"), F.max("beaten").over(ordered).alias("carried_second")
    ).where("carried is not null")

    best = F.greatest("best", "carried")
    second = F.greatest("second", "carried_second", lesser(F.col("best"), F.col("carried")))
    shown = line.where("turn = 1").join(carried, ["comment_id", "slice"], "left").select(
        "event_id", F.when(best["event_id"] == F.col("event_id"), second).otherwise(best)["event_id"].alias("shown_id")
    )
    bodies = events.select(F.col("event_id").alias("shown_id"), F.col("version").alias("shown_version"), F.col("body").alias("shown_body"))
    stale = F.coalesce(F.col("shown_version") < F.col("version") - 1, F.lit(True))
    return (
        events.select("event_id", "comment_id", "version", "event_time").join(shown, "event_id").join(bodies, "shown_id", "left")
        .select("event_id", "comment_id", "version", "event_time", "shown_version", "shown_body", stale.alias("is_stale"))
    )


# The same by pairing every change with all other events of its comment, in DuckDB.
EDITS_ON_STALE_TEXT_SQL = """WITH seen AS (SELECT DISTINCT * FROM comment_feed)
SELECT c.event_id, c.comment_id, c.version, c.event_time, o.version AS shown_version, o.body AS shown_body,
       coalesce(o.version < c.version - 1, true) AS is_stale
FROM seen c LEFT JOIN seen o ON o.comment_id = c.comment_id AND o.event_id <> c.event_id AND o.arrived_at <= c.event_time
WHERE c.op IN ('edit', 'delete')
QUALIFY row_number() OVER (PARTITION BY c.event_id ORDER BY o.version DESC NULLS LAST, o.arrived_at DESC, o.event_id DESC) = 1"""

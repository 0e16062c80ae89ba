"""Who answers whom: discussion threads and the influence of authors.

A comment is a distinct ``comment_id`` and has at most one parent, so the
comments form chains that end at a post, at a missing comment or at a comment
without a parent. Damaged dumps also have chains that run in a circle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordstats.storage import materialize

NO_AUTHORS = ("", "[deleted]")
#: Share of an author's influence that goes to the authors they answer; the rest is spread evenly.
DAMPING = 0.85
#: Largest relative error of an influence.
INFLUENCE_ERROR = 0.002


def real_author(author: str = "author") -> Column:
    """The author, or null where none is named."""
    return F.when(~F.col(author).isin(*NO_AUTHORS), F.col(author))


def comment_threads(comments: DataFrame) -> DataFrame:
    """Each comment's thread, its depth there and its number of direct ``replies``.

    ``thread_id`` is the first id up the chain of parents that is no comment, or
    else the comment at its top, whose depth is 0. Both are null where the chain
    runs in a circle. Where rows of one comment name several parents, the
    smallest counts. Rows without a ``comment_id`` are left out.

    Each round looks up the ancestor that a comment has reached and takes over
    that one's lead, so the distance covered doubles. A chain is finished from
    its top, so a round that finishes no comment leaves only circles, and the
    number of rounds grows with the logarithm of the longest chain. Every lookup
    is by a unique id: where a third of all comments answer the same one, Spark
    splits that part of the join.
    """
    comments = materialize(
        comments.where("comment_id is not null").groupBy("comment_id").agg(F.min("parent_id").alias("parent_id")), "threads"
    )
    known = comments.select(F.col("comment_id").alias("parent_id"), F.lit(True).alias("known"))
    states = materialize(
        comments.join(known, "parent_id", "left").select(
            "comment_id",
            F.when(F.col("known"), F.col("parent_id")).alias("ahead"),
            F.when(F.col("known").isNull(), F.coalesce("parent_id", "comment_id")).alias("thread_id"),
            F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("bigint").alias("steps"),
        ),
        "threads",
    )
    finished, open_ = [states.where("ahead is null")], states.where("ahead is not null")
    while not open_.isEmpty():
        reached = reduce(DataFrame.union, finished, open_).select(
            F.col("comment_id").alias("ahead"), F.col("ahead").alias("next"), F.col("thread_id").alias("found"), F.col("steps").alias("more")
        )
        moved = materialize(
            open_.join(reached, "ahead").select(
                "comment_id", F.col("next").alias("ahead"), F.col("found").alias("thread_id"), (F.col("steps") + F.col("more")).alias("steps")
            ),
            "threads",
        )
        finished.append(moved.where("ahead is null"))
        open_ = moved.where("ahead is not null")
        if finished[-1].isEmpty():
            break
    replies = comments.groupBy(F.col("parent_id").alias("comment_id")).agg(F.count("*").alias("replies"))
    return reduce(DataFrame.union, finished, open_).join(replies, "comment_id", "left").select(
        "comment_id", "thread_id", F.when(F.col("thread_id").isNotNull(), F.col("steps")).cast("int").alias("depth"),
        F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
    )


def reply_counts(comments: DataFrame) -> DataFrame:
    """How often each ``author`` answers each ``answered`` author; answers to oneself do not count."""
    comments = materialize(
        comments.where("comment_id is not null").groupBy("comment_id").agg(F.min("parent_id").alias("parent_id"), F.min(real_author()).alias("author")),
        "influence",
    )
    parents = comments.select(F.col("comment_id").alias("parent_id"), F.col("author").alias("answered"))
    return comments.join(parents, "parent_id").where("author <> answered").groupBy("author", "answered").agg(F.count("*").alias("replies"))


def author_influence(comments: DataFrame, error: float = INFLUENCE_ERROR) -> DataFrame:
    """Authors by who answers them: an author counts for more when much-answered authors answer them.

    Each author passes on DAMPING of their influence to those they answer, in
    proportion to the replies, and an author who answers nobody passes it on to
    all. The rest is the same for everyone; all influences sum to 1.

    The influences are improved until no author's changes by more than ``error``
    times the even share, which every author has. What later steps could still
    add to an author is then at most ``error`` times their influence.
    """
    pairs = materialize(reply_counts(comments), "influence")
    sides = pairs.select("author", F.col("replies").alias("written"), F.lit(0).alias("received")).union(
        pairs.select("answered", F.lit(0), "replies")
    )
    authors = materialize(
        sides.groupBy("author").agg(F.sum("written").alias("replies_written"), F.sum("received").alias("replies_received")), "influence"
    )
    count = authors.count()
    if not count:
        return authors.withColumn("influence", F.lit(0.0))
    written = authors.select("author", "replies_written")
    shares = materialize(pairs.join(written, "author").select("author", "answered", (F.col("replies") / F.col("replies_written")).alias("share")), "influence")
    even = (1 - DAMPING) / count
    scored = authors.withColumn("influence", F.lit(1.0 / count))
    while True:
        silent = scored.agg(F.sum(F.when(F.col("replies_written") == 0, F.col("influence")))).first()[0] or 0.0
        passed = scored.select("author", "influence").join(shares, "author").groupBy(F.col("answered").alias("author")).agg(
            F.sum(F.col("influence") * F.col("share")).alias("passed")
        )
        value = F.lit(even) + DAMPING * (F.coalesce("passed", F.lit(0.0)) + F.lit(silent / count))
        moved = materialize(
            scored.join(passed, "author", "left").select(
                "author", "replies_written", "replies_received", value.alias("influence"), F.abs(value - F.col("influence")).alias("change")
            ),
            "influence",
        )
        scored = moved.drop("change")
        if moved.agg(F.max("change")).first()[0] <= error * even:
            return scored


# The same threads in DuckDB, from the tops of the chains downwards.
COMMENT_THREADS_SQL = """WITH RECURSIVE comments AS MATERIALIZED (
  SELECT comment_id, min(parent_id) AS parent_id FROM raw_comments WHERE comment_id IS NOT NULL GROUP BY comment_id
), threads AS (
  SELECT comment_id, coalesce(parent_id, comment_id) AS thread_id, CASE WHEN parent_id IS NULL THEN 0 ELSE 1 END AS depth
  FROM comments WHERE parent_id IS NULL OR parent_id NOT IN (SELECT comment_id FROM comments)
  UNION ALL
  SELECT c.comment_id, t.thread_id, t.depth + 1 FROM comments c JOIN threads t ON c.parent_id = t.comment_id
)
SELECT c.comment_id, t.thread_id, t.depth, coalesce(r.replies, 0) AS replies
FROM comments c LEFT JOIN threads t USING (comment_id)
LEFT JOIN (SELECT parent_id, count(*) AS replies FROM comments GROUP BY parent_id) r ON r.parent_id = c.comment_id"""

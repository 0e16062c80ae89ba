"""What deleted comments were about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.functions.text import tokenize
from wordstats.operators.clean import TOKENS_SQL, once, trimmed_or_empty
from wordstats.storage import materialize


def last_texts(events: DataFrame) -> DataFrame:
    """Each comment's last text and community, and whether the comment was ``deleted`` in the end.

    Deletions carry no text, so it comes from the last event of another kind;
    comments without one are left out. Redelivered events change nothing.
    """
    order = [F.col(c) for c in ("version", "arrived_at", "event_id")]
    text = F.struct(*order, "subreddit", "body")
    return (
        events.groupBy("comment_id")
        .agg(F.max(F.struct(*order, "op"))["op"].alias("op"), F.max(F.when(F.col("op") != "delete", text)).alias("text"))
        .where("text is not null")
        .select("comment_id", "text.subreddit", "text.body", (F.col("op") == "delete").alias("deleted"))
    )


def deleted_comment_words(events: DataFrame) -> DataFrame:
    """For each community, the words of its deleted comments and how much likelier comments with them are deleted.

    ``lift`` compares the share of deleted comments among those with the word
    (``deletion_rate``) with the share among all comments of the community.
    Comments without a community or without words do not count.

    A community's own totals are counted in the same pass as its words, as the
    row of no word; only words that a deleted comment holds are joined to them.
    """
    counted = (
        last_texts(events).select(trimmed_or_empty("subreddit").alias("subreddit"), "deleted", once(tokenize("body")).alias("tokens"))
        .where((F.col("subreddit") != "") & (F.size("tokens") > 0))
        .select("subreddit", "deleted", F.explode(F.array_append(F.array_distinct("tokens"), F.lit(None))).alias("word"))
        .groupBy("subreddit", "word").agg(F.count("*").alias("comments"), F.count_if("deleted").alias("deleted_comments"))
        .where("deleted_comments > 0")
    )
    counted = materialize(counted, "deletions")
    usual = counted.where("word is null").select("subreddit", (F.col("deleted_comments") / F.col("comments")).alias("usual_rate"))
    rate = F.col("deleted_comments") / F.col("comments")
    return counted.where("word is not null").join(usual, "subreddit").select(
        "subreddit", "word", "comments", "deleted_comments", rate.alias("deletion_rate"), (rate / F.col("usual_rate")).alias("lift")
    )


DELETED_COMMENT_WORDS_SQL = r"""WITH events AS (SELECT DISTINCT * FROM comment_feed),
texts AS (
  SELECT comment_id, regexp_replace(subreddit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS subreddit, body FROM events WHERE op <> 'delete'
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY version DESC, arrived_at DESC, event_id DESC) = 1
), ends AS (
  SELECT comment_id, op = 'delete' AS deleted FROM events
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY version DESC, arrived_at DESC, event_id DESC) = 1
), counted AS (
  SELECT comment_id, subreddit, deleted, """ + TOKENS_SQL.format(body="body") + r""" AS tokens
  FROM texts JOIN ends USING (comment_id) WHERE subreddit <> ''
), usual AS (
  SELECT subreddit, avg(deleted::INT) AS usual_rate FROM counted WHERE len(tokens) > 0 GROUP BY subreddit
), words AS (SELECT subreddit, deleted, unnest(list_distinct(tokens)) AS word FROM counted)
SELECT subreddit, word, count(*) AS comments, count(*) FILTER (deleted) AS deleted_comments,
       avg(deleted::INT) AS deletion_rate, avg(deleted::INT) / usual_rate AS lift
FROM words JOIN usual USING (subreddit) GROUP BY subreddit, word, usual_rate HAVING deleted_comments > 0"""

"""Table functions that analysts call from SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.operators.clean import VALID_COMMENTS_SQL

COMMUNITY_WORDS = "community_words"

# The log-likelihood ratio of two shares, by the words that are used more by either side.
CONTRAST_COMMUNITIES = f"""
CREATE OR REPLACE TEMPORARY FUNCTION contrast_communities(community_a STRING, community_b STRING, top_n INT DEFAULT 10)
RETURNS TABLE (side STRING, word STRING, occurrences_a BIGINT, occurrences_b BIGINT, score DOUBLE, rank INT)
RETURN
  WITH used AS (
    SELECT word, if(subreddit = community_a, occurrences, 0) AS a, if(subreddit = community_b, occurrences, 0) AS b
    FROM {COMMUNITY_WORDS} WHERE subreddit IN (community_a, community_b)
  ), counts AS (
    SELECT word, sum(a) AS a, sum(b) AS b FROM used GROUP BY word
  ), totals AS (
    SELECT sum(a) AS all_a, sum(b) AS all_b FROM used
  ), shares AS (
    SELECT word, a, b, a / all_a AS share_a, b / all_b AS share_b, (a + b) / (all_a + all_b) AS share
    FROM counts CROSS JOIN totals WHERE all_a > 0 AND all_b > 0
  ), scored AS (
    SELECT if(share_a > share_b, 'a', 'b') AS side, word, a, b,
           2 * (if(a > 0, a * ln(share_a / share), 0) + if(b > 0, b * ln(share_b / share), 0)) AS score
    FROM shares WHERE share_a <> share_b
  ), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY side ORDER BY score DESC, word) AS place FROM scored
  )
  SELECT side, word, a, b, score, place FROM ranked WHERE place <= top_n
"""


def register_contrast_communities(normalized: DataFrame) -> None:
    """Let SQL text call ``contrast_communities(community_a, community_b, top_n)`` over these comments.

    It lists the words that set two communities apart, for each side the
    ``top_n`` with the highest log-likelihood ratio. Equal shares on both sides,
    or a community without comments, give no rows. The words of each community
    are counted in the view ``community_words``; pass stored comments, or each
    call reads them anew.
    """
    words = normalized.select("subreddit", F.explode("tokens").alias("word"))
    words.groupBy("subreddit", "word").agg(F.count("*").alias("occurrences")).createOrReplaceTempView(COMMUNITY_WORDS)
    normalized.sparkSession.sql(CONTRAST_COMMUNITIES)


# The ten words of each side for the two communities with the most comments, in DuckDB.
CONTRAST_COMMUNITIES_SQL = VALID_COMMENTS_SQL + """, largest AS (
  SELECT subreddit, row_number() OVER (ORDER BY count(*) DESC, subreddit) AS place FROM valid GROUP BY subreddit
), words AS (
  SELECT place, unnest(tokens) AS word FROM valid JOIN largest USING (subreddit) WHERE place <= 2
), counts AS (
  SELECT word, count(*) FILTER (place = 1) AS a, count(*) FILTER (place = 2) AS b FROM words GROUP BY word
), shares AS (
  SELECT *, a / sum(a) OVER () AS x, b / sum(b) OVER () AS y, (a + b) / (sum(a) OVER () + sum(b) OVER ()) AS p FROM counts
)
SELECT CASE WHEN x > y THEN 'a' ELSE 'b' END AS side, word, a AS occurrences_a, b AS occurrences_b,
       2 * (CASE WHEN a > 0 THEN a * ln(x / p) ELSE 0 END + CASE WHEN b > 0 THEN b * ln(y / p) ELSE 0 END) AS score,
       row_number() OVER (PARTITION BY side ORDER BY score DESC, word) AS rank
FROM shares WHERE x <> y QUALIFY rank <= 10"""

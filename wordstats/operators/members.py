"""Communities by their members: the authors who write there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordstats.operators.clean import VALID_COMMENTS_SQL
from wordstats.operators.ranking import top_n_per_group
from wordstats.operators.replies import real_author
from wordstats.storage import materialize

MIN_SHARED = 2
TOP_RELATED = 10
#: Authors in more communities than this are dealt out in parts of about this many.
PART_SIZE = 200
#: Slack on the floor of an overlap, so that rounding never drops a pair.
ROUNDING = 1e-9


def community_members(comments: DataFrame) -> DataFrame:
    """The distinct authors of each community's comments; comments without a named author are left out."""
    return comments.select("subreddit", real_author().alias("author")).where("author is not null").distinct()


def shared_counts(members: DataFrame) -> DataFrame:
    """How many members the communities ``a`` and ``b``, a < b, share, for all pairs that share any.

    ``members`` has each member's ``parts``. A member of very many communities
    is met in several tasks, one for each pair of parts of their communities.
    Pairs are left out where the smaller ``size`` is too small a share of the
    larger for either community's ``floor``.
    """
    part = F.pmod(F.xxhash64("subreddit"), F.col("parts"))
    dealt = members.withColumn("part", part)
    left = dealt.select(
        "author", F.col("part").alias("i"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("j"),
        F.col("subreddit").alias("x"), F.col("size").alias("size_x"), F.col("floor").alias("floor_x"),
    )
    right = dealt.select(
        "author", F.explode(F.sequence(F.lit(0).cast("bigint"), "part")).alias("i"), F.col("part").alias("j"),
        F.col("subreddit").alias("y"), F.col("size").alias("size_y"), F.col("floor").alias("floor_y"),
    )
    met = left.join(right, ["author", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    floor = F.least("floor_x", "floor_y") * (1 - ROUNDING)
    met = met.where(F.least("size_x", "size_y") >= floor * F.greatest("size_x", "size_y"))
    return met.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("shared_authors"))


def overlaps(shared: DataFrame, sizes: DataFrame) -> DataFrame:
    """Each pair in both directions: ``subreddit``, ``related``, ``shared_authors``, and the share of both's members that these are."""
    size = lambda side: sizes.select(F.col("subreddit").alias(side), F.col("size").alias(f"size_{side}"))
    total = F.col("size_a") + F.col("size_b") - F.col("shared_authors")
    pairs = shared.join(size("a"), "a").join(size("b"), "b").withColumn("overlap", F.col("shared_authors") / total)
    ways = F.array(F.struct(F.col("a").alias("subreddit"), F.col("b").alias("related")), F.struct(F.col("b").alias("subreddit"), F.col("a").alias("related")))
    return pairs.select(F.explode(ways).alias("pair"), "shared_authors", "overlap").select("pair.*", "shared_authors", "overlap")


def best_related(pairs: DataFrame, min_shared: int, top_n: int) -> DataFrame:
    return top_n_per_group(pairs.where(F.col("shared_authors") >= min_shared), ["subreddit"], [F.col("overlap").desc(), F.col("related")], top_n)


def related_communities(
    comments: DataFrame, min_shared: int = MIN_SHARED, top_n: int = TOP_RELATED, part_size: int = PART_SIZE
) -> DataFrame:
    """For each community, the ``top_n`` others that share the largest part of their members with it.

    Most authors write in few communities and cost little to compare. They are
    counted first. What they share gives every community a floor: the overlap
    that a listed partner has at least. No overlap exceeds the ratio of the two
    sizes, so the few authors who write nearly everywhere are then compared only
    for pairs of communities whose sizes allow the floor of one of them.
    """
    members = materialize(community_members(comments), "related")
    sizes = materialize(members.groupBy("subreddit").agg(F.count("*").alias("size")), "related")
    breadths = members.groupBy("author").agg(F.ceil(F.count("*") / part_size).alias("parts"))
    described = materialize(members.join(breadths, "author").join(sizes, "subreddit"), "related")
    narrow, wide = described.where("parts = 1"), described.where("parts > 1")
    counted = materialize(shared_counts(narrow.withColumn("floor", F.lit(0.0))), "related")
    if not wide.isEmpty():
        listed = best_related(overlaps(counted, sizes), min_shared, top_n)
        floors = listed.groupBy("subreddit").agg(F.when(F.count("*") == top_n, F.min("overlap")).alias("floor"))
        floors = materialize(sizes.join(floors, "subreddit", "left").select("subreddit", F.coalesce("floor", F.lit(0.0)).alias("floor")), "related")
        more = shared_counts(wide.join(floors, "subreddit"))
        counted = materialize(counted.union(more).groupBy("a", "b").agg(F.sum("shared_authors").alias("shared_authors")), "related")
    return best_related(overlaps(counted, sizes), min_shared, top_n).select("subreddit", "related", "shared_authors", "overlap", "rank")


def author_retention(comments: DataFrame) -> DataFrame:
    """How many of the authors who began in a community in one year comment there in that and each later year.

    An author's cohort in a community is the year of their first comment
    there. Years in which none of a cohort comments are left out. All that is
    kept of an author is the set of their years in each community, gathered
    before the shuffle, so busy authors cost no more than others.
    """
    named = comments.select("subreddit", "year", real_author().alias("author")).where("author is not null")
    years = named.groupBy("subreddit", "author").agg(F.collect_set("year").alias("years"))
    active = (
        years.select("subreddit", F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
        .groupBy("subreddit", "cohort_year", "year").agg(F.count("*").alias("active_authors"))
    )
    began = F.max(F.when(F.col("year") == F.col("cohort_year"), F.col("active_authors")))
    cohorts = active.withColumn("authors", began.over(Window.partitionBy("subreddit", "cohort_year")))
    return cohorts.select(
        "subreddit", "cohort_year", "year", "authors", "active_authors", (F.col("active_authors") / F.col("authors")).alias("retention")
    )


RELATED_COMMUNITIES_SQL = VALID_COMMENTS_SQL + f""", members AS (
  SELECT DISTINCT subreddit, author FROM valid WHERE author NOT IN ('', '[deleted]')
), sizes AS (SELECT subreddit, count(*) AS size FROM members GROUP BY subreddit),
shared AS (
  SELECT a.subreddit, b.subreddit AS related, count(*) AS shared_authors
  FROM members a JOIN members b ON a.author = b.author AND a.subreddit <> b.subreddit GROUP BY a.subreddit, b.subreddit
), scored AS (
  SELECT s.subreddit, related, shared_authors, shared_authors / (x.size + y.size - shared_authors) AS overlap
  FROM shared s JOIN sizes x ON x.subreddit = s.subreddit JOIN sizes y ON y.subreddit = related
  WHERE shared_authors >= {MIN_SHARED}
)
SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY overlap DESC, related) AS rank
FROM scored QUALIFY rank <= {TOP_RELATED}"""

AUTHOR_RETENTION_SQL = VALID_COMMENTS_SQL + """, active AS (
  SELECT DISTINCT subreddit, author, year FROM valid WHERE author NOT IN ('', '[deleted]')
), cohorts AS (SELECT subreddit, author, min(year) AS cohort_year FROM active GROUP BY subreddit, author),
sizes AS (SELECT subreddit, cohort_year, count(*) AS authors FROM cohorts GROUP BY subreddit, cohort_year)
SELECT subreddit, cohort_year, year, authors, count(*) AS active_authors, count(*) / authors AS retention
FROM active JOIN cohorts USING (subreddit, author) JOIN sizes USING (subreddit, cohort_year)
GROUP BY subreddit, cohort_year, year, authors"""

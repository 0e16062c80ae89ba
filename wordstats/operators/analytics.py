"""Word analytics over normalized comments.

Every function takes the normalized comment table (year, subreddit, score,
tokens) and returns a lazy DataFrame. Rankings go through
:func:`~wordstats.operators.ranking.top_n_per_group`, so a partial
``WindowGroupLimit`` cuts each task's rows before the group shuffle; per-group
measures are joined on the group keys, never gathered with a window over a
whole group's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.operators.clean import VALID_COMMENTS_SQL
from wordstats.operators.counts import GROUP_KEYS, split_word_and_group_counts, word_and_group_counts
from wordstats.operators.similarity import similarity_sql
from wordstats.operators.ranking import by_count_then_word, rank_with_group_row, top_n_per_group

DEFAULT_TOP_N = 10


def group_summary(normalized: DataFrame) -> DataFrame:
    """Per group: comments, avg_score, total_tokens, distinct_words, max_tokens, mean_tokens.

    One grouping-sets aggregate over the tokens gives a row per (group, word)
    and one per group; a second, partial aggregate per group counts the word
    rows. The input is read once.
    """
    exploded = normalized.select(
        *GROUP_KEYS, "score", F.size("tokens").alias("_n"), F.posexplode("tokens").alias("_pos", "word")
    )
    first = F.col("_pos") == 0
    sets = exploded.groupingSets([[*GROUP_KEYS, "word"], list(GROUP_KEYS)], *GROUP_KEYS, "word").agg(
        F.count("*").alias("_tokens"),
        F.count(F.when(first, 1)).alias("_comments"),
        F.sum(F.when(first, F.col("score"))).alias("_score_sum"),
        F.max(F.when(first, F.col("_n"))).alias("_max_tokens"),
        F.grouping_id().alias("_set"),
    )
    group_row = F.col("_set") > 0

    def of_group(col: str) -> Column:
        return F.max(F.when(group_row, F.col(col)))

    summary = sets.groupBy(*GROUP_KEYS).agg(
        of_group("_comments").alias("comments"),
        (of_group("_score_sum") / of_group("_comments")).alias("avg_score"),
        of_group("_tokens").cast("bigint").alias("total_tokens"),
        F.count(F.when(~group_row, 1)).alias("distinct_words"),
        of_group("_max_tokens").cast("int").alias("max_tokens"),
    )
    return summary.select(
        *GROUP_KEYS, "comments", "avg_score", "total_tokens", "distinct_words", "max_tokens",
        (F.col("total_tokens") / F.col("comments")).alias("mean_tokens"),
    )


def vocabulary_by_year(normalized: DataFrame) -> DataFrame:
    """Per (subreddit, year): distinct words, and those never used there in an earlier year."""
    used = normalized.select("subreddit", "year", F.explode("tokens").alias("word")).distinct()
    first_year = F.min("year").over(Window.partitionBy("subreddit", "word"))
    marked = used.withColumn("_first", first_year)
    return marked.groupBy("subreddit", "year").agg(
        F.count("*").alias("distinct_words"),
        F.count(F.when(F.col("year") == F.col("_first"), 1)).alias("new_words"),
    )


def word_document_frequency(normalized: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per group, the words used by the most comments (once per comment), with their share."""
    per_comment = normalized.select(*GROUP_KEYS, F.posexplode(F.array_distinct("tokens")).alias("_pos", "word"))
    measures = {"comment_count": F.count("*"), "_comments": F.count(F.when(F.col("_pos") == 0, 1))}
    ranked = rank_with_group_row(
        per_comment, GROUP_KEYS, "word", measures, by_count_then_word("comment_count"), top_n
    )
    return ranked.select(
        *GROUP_KEYS, "word", "comment_count", (F.col("comment_count") / F.col("group__comments")).alias("share"), "rank"
    )


def distinctive_words_tfidf(normalized: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per group, words ranked by term frequency times ln(groups in year / groups using the word)."""
    counts, groups = split_word_and_group_counts(word_and_group_counts(normalized))
    totals = groups.select(*GROUP_KEYS, F.col("total_tokens").alias("_total"))
    totals = totals.join(totals.groupBy("year").agg(F.count("*").alias("_groups")), "year")
    groups_with_word = counts.groupBy("year", "word").agg(F.count("*").alias("_with_word"))
    weighted = (
        counts.join(totals, list(GROUP_KEYS))
        .join(groups_with_word, ["year", "word"])
        .select(
            *GROUP_KEYS,
            "word",
            "occurrences",
            (
                (F.col("occurrences") / F.col("_total"))
                * F.log(F.col("_groups").cast("double") / F.col("_with_word"))
            ).alias("weight"),
        )
    )
    ranked = top_n_per_group(weighted, GROUP_KEYS, [F.col("weight").desc(), F.col("word").asc()], top_n)
    return ranked.select(*GROUP_KEYS, "word", "occurrences", "weight", "rank")


def word_trend_by_year(normalized: DataFrame) -> DataFrame:
    """Each word's relative frequency per group next to the same word's value a year earlier.

    The earlier value is 0.0 when the earlier group exists without the word,
    and null when the community had no valid comment that year.
    """
    counts, groups = split_word_and_group_counts(word_and_group_counts(normalized))
    totals = groups.select(*GROUP_KEYS, F.col("total_tokens").alias("_total"))
    freq = counts.join(totals, list(GROUP_KEYS)).select(
        *GROUP_KEYS, "word", "occurrences", (F.col("occurrences") / F.col("_total")).alias("relative_frequency")
    )
    earlier = freq.select(
        (F.col("year").cast("bigint") + 1).alias("year"), "subreddit", "word", F.col("relative_frequency").alias("_prev")
    )
    earlier_groups = totals.select((F.col("year").cast("bigint") + 1).alias("year"), "subreddit", F.lit(True).alias("_prev_group"))
    joined = freq.join(earlier, [*GROUP_KEYS, "word"], "left").join(earlier_groups, list(GROUP_KEYS), "left")
    prev = F.when(F.col("_prev_group"), F.coalesce(F.col("_prev"), F.lit(0.0)))
    return joined.select(
        *GROUP_KEYS,
        "word",
        "occurrences",
        "relative_frequency",
        prev.alias("prev_relative_frequency"),
        (F.col("relative_frequency") - prev).alias("change"),
    )


def rising_words(normalized: DataFrame, min_occurrences: int = 5, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per group, the words whose relative frequency grew most since the year before."""
    trend = word_trend_by_year(normalized).where(
        F.col("change").isNotNull() & (F.col("occurrences") >= min_occurrences)
    )
    ranked = top_n_per_group(trend, GROUP_KEYS, [F.col("change").desc(), F.col("word").asc()], top_n)
    return ranked.select(*GROUP_KEYS, "word", "occurrences", "change", "rank")


def adjacent_pairs(tokens: Column) -> Column:
    """'first second' for every two adjacent tokens of one comment (k tokens give k - 1)."""
    n = F.size(tokens) - 1
    return F.zip_with(
        F.slice(tokens, F.lit(1), n), F.slice(tokens, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b)
    )


def top_bigrams_per_group(normalized: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per group, the most frequent pairs of adjacent tokens within a comment."""
    bigrams = normalized.select(*GROUP_KEYS, F.explode(adjacent_pairs(F.col("tokens"))).alias("bigram"))
    counted = bigrams.groupBy(*GROUP_KEYS, "bigram").agg(F.count("*").alias("occurrences"))
    ranked = top_n_per_group(counted, GROUP_KEYS, by_count_then_word(word_col="bigram"), top_n)
    return ranked.select(*GROUP_KEYS, "bigram", "occurrences", "rank")


def _pairs(sets: DataFrame, keys: Sequence[str], set_col: str, limit: int | None = None) -> DataFrame:
    """Unordered pairs (word_a < word_b) of each row's sorted word set.

    With ``limit`` only the ``limit`` alphabetically smallest pairs are made.
    """
    firsts = sets.select(*keys, set_col, F.posexplode(set_col).alias("_i", "word_a"))
    length = F.size(set_col)
    if limit is not None:
        # Pairs that start with an earlier word.
        before = F.col("_i").cast("bigint") * (2 * F.size(set_col) - F.col("_i") - 1) / 2
        firsts = firsts.where(before < limit)
        length = (F.lit(limit) - before).cast("int")
    seconds = F.slice(set_col, F.col("_i") + 2, length)
    return firsts.select(*keys, "word_a", F.explode(seconds).alias("word_b"))


# How many of a group's most widespread words seed its lower bound on the top-N pair count.
SEED_WORDS = 50
# Comments of a group whose pairs are counted in one task.
PART_COMMENTS = 50_000


def word_cooccurrence_top(
    normalized: DataFrame, top_n: int = DEFAULT_TOP_N, seed_words: int = SEED_WORDS, part_comments: int = PART_COMMENTS
) -> DataFrame:
    """Per group, the word pairs found together in the most comments.

    Each comment contributes every unordered pair of its distinct tokens once
    (word_a < word_b). Generating all pairs is quadratic in comment length,
    so only the pairs that can reach the top are made, and the result is
    still exact:

    * A pair's count is at most the number of comments using its rarer word.
      Pairs among each group's ``seed_words`` most widespread words are
      counted exactly; their ``top_n``-th largest count ``floor`` is a lower
      bound on the group's true ``top_n``-th count. Only words used by at
      least ``max(2, floor)`` comments can then be in a top pair, and pairs
      among those words are counted exactly over every comment.
    * Those pairs are counted where a group's comments lie together, in parts
      of about ``part_comments``. A group of one part is whole there, so only
      its pairs that reach ``floor`` go on; of larger groups every part sends
      each of its pairs once.
    * A pair found in one comment (count 1) can only rank through the
      alphabetical tie-break. If it ranks, it is among its own comment's
      ``top_n`` alphabetically smallest pairs; otherwise those smaller pairs
      would rank above it. Those pairs join the candidates with count 1, in
      groups whose ``floor`` does not already rule them out.

    The word sets are checkpointed with a row id, since several steps read
    them, and a group's sets are kept together, so that its counts are
    summed before they are shuffled.
    """
    from wordstats.storage import materialize

    sets = materialize(
        normalized.select(*GROUP_KEYS, F.array_sort(F.array_distinct("tokens")).alias("_set"))
        .hint("rebalance", *GROUP_KEYS)
        .withColumn("_cid", F.monotonically_increasing_id())
    )
    members = sets.select(*GROUP_KEYS, "_cid", F.explode("_set").alias("word"))
    spread = materialize(members.groupBy(*GROUP_KEYS, "word").agg(F.count("*").alias("_df")).where(F.col("_df") >= 2))

    seeds = top_n_per_group(spread, GROUP_KEYS, by_count_then_word("_df"), seed_words)
    seeds = materialize(seeds.groupBy(*GROUP_KEYS).agg(F.collect_list("word").alias("_seeds")))
    seeded_sets = sets.join(seeds, list(GROUP_KEYS)).select(*GROUP_KEYS, F.array_intersect("_set", "_seeds").alias("_set"))
    seeded = _pairs(seeded_sets, GROUP_KEYS, "_set").groupBy(*GROUP_KEYS, "word_a", "word_b").agg(
        F.count("*").alias("comments")
    )
    floors = top_n_per_group(seeded, GROUP_KEYS, [F.col("comments").desc()], top_n, rank_col="_r")
    floors = floors.where(F.col("_r") == top_n).select(*GROUP_KEYS, F.col("comments").alias("_floor"))
    parts = F.ceil(F.count("*") / F.lit(part_comments)).cast("int")
    groups = materialize(
        sets.groupBy(*GROUP_KEYS).agg(parts.alias("_parts")).join(floors, list(GROUP_KEYS), "left")
        .select(*GROUP_KEYS, "_parts", F.greatest(F.lit(2), F.coalesce("_floor", F.lit(0))).alias("_least"),
                (F.coalesce("_floor", F.lit(0)) < 2).alias("_open"))
    )

    frequent = spread.join(groups, list(GROUP_KEYS)).where(F.col("_df") >= F.col("_least"))
    place = [*GROUP_KEYS, "_part"]
    together = (
        members.join(frequent.select(*GROUP_KEYS, "word", "_parts", "_least"), [*GROUP_KEYS, "word"])
        .withColumn("_part", F.pmod(F.xxhash64("_cid"), "_parts").cast("int"))
        .repartition(*place)
        .groupBy(*place, "_parts", "_least", "_cid").agg(F.array_sort(F.collect_list("word")).alias("_set"))
    )
    in_part = _pairs(together, [*place, "_parts", "_least"], "_set").groupBy(
        *place, "_parts", "_least", "word_a", "word_b"
    ).agg(F.count("*").alias("comments"))
    repeated = in_part.where((F.col("_parts") > 1) | (F.col("comments") >= F.col("_least"))).groupBy(
        *GROUP_KEYS, "word_a", "word_b"
    ).agg(F.sum("comments").alias("comments"))
    open_sets = sets.join(groups.where("_open"), list(GROUP_KEYS), "left_semi")
    smallest = _pairs(open_sets, GROUP_KEYS, "_set", limit=max(int(top_n), 0)).select(
        *GROUP_KEYS, "word_a", "word_b", F.lit(1).cast("bigint").alias("comments")
    )
    candidates = repeated.unionByName(smallest).groupBy(*GROUP_KEYS, "word_a", "word_b").agg(
        F.max("comments").alias("comments")
    )
    order = [F.col("comments").desc(), F.col("word_a").asc(), F.col("word_b").asc()]
    ranked = top_n_per_group(candidates, GROUP_KEYS, order, top_n)
    return ranked.select(*GROUP_KEYS, "word_a", "word_b", "comments", "rank")


def word_frequency_series(normalized: DataFrame, words: Iterable[str]) -> DataFrame:
    """Count and relative frequency of each listed word in every group, 0 when absent.

    The word list is a small parameter. Each comment's tokens are filtered by
    it once; only listed words and the comment's token total go on to the
    counts, so the work does not grow with the length of the list.
    """
    listed = sorted(set(words))
    total = F.struct(F.lit(None).cast("string").alias("word"), F.size("tokens").alias("n"))
    found = F.transform(
        F.filter("tokens", lambda token: token.isin(listed)), lambda token: F.struct(token.alias("word"), F.lit(1).alias("n"))
    )
    counted = (
        normalized.select(*GROUP_KEYS, F.explode(F.concat(F.array(total), found)).alias("_p"))
        .groupBy(*GROUP_KEYS, F.col("_p.word").alias("word"))
        .agg(F.sum("_p.n").alias("n"))
    )
    named = F.when(F.col("word").isNotNull(), F.struct("word", "n"))
    per_group = counted.groupBy(*GROUP_KEYS).agg(
        F.max(F.when(F.col("word").isNull(), F.col("n"))).alias("total_tokens"),
        F.map_from_entries(F.collect_list(named)).alias("_counts"),
    )
    rows = per_group.withColumn("word", F.explode(F.array(*map(F.lit, listed)).cast("array<string>")))
    occurrences = F.coalesce(F.col("_counts")[F.col("word")], F.lit(0)).cast("bigint")
    return rows.select(
        *GROUP_KEYS, "word", occurrences.alias("occurrences"), "total_tokens",
        (occurrences / F.col("total_tokens")).alias("relative_frequency"),
    )


def score_by_word(normalized: DataFrame, min_comments: int = 20, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per group, the words whose comments score best on average, among words in enough comments."""
    per_comment = normalized.select(*GROUP_KEYS, "score", F.explode(F.array_distinct("tokens")).alias("word"))
    scored = per_comment.groupBy(*GROUP_KEYS, "word").agg(
        F.count("*").alias("comments"), (F.sum("score") / F.count("*")).alias("mean_score")
    )
    kept = scored.where((F.col("comments") >= min_comments) & ~F.isnan("mean_score"))
    ranked = top_n_per_group(kept, GROUP_KEYS, [F.col("mean_score").desc(), F.col("word").asc()], top_n)
    return ranked.select(*GROUP_KEYS, "word", "comments", "mean_score", "rank")


def top_communities_per_year(normalized: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per year, the communities with the most valid comments and their share of the year."""
    measures = {"comments": F.count("*"), "_score_sum": F.sum("score")}
    ranked = rank_with_group_row(
        normalized, ["year"], "subreddit", measures, by_count_then_word("comments", "subreddit"), top_n
    )
    return ranked.select(
        *GROUP_KEYS,
        "comments",
        (F.col("comments") / F.col("group_comments")).alias("share"),
        (F.col("_score_sum") / F.col("comments")).alias("avg_score"),
        "rank",
    )


# DuckDB statements of the analytics over a ``raw_comments`` view, for tests.
_WORDS_SQL = VALID_COMMENTS_SQL + """, wc AS (
  SELECT year, subreddit, word, count(*) AS occurrences
  FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid) GROUP BY year, subreddit, word
), totals AS (
  SELECT year, subreddit, sum(occurrences) AS total FROM wc GROUP BY year, subreddit
)
"""

GROUP_SUMMARY_SQL = VALID_COMMENTS_SQL + """, vocab AS (
  SELECT year, subreddit, count(DISTINCT word) AS distinct_words
  FROM (SELECT year, subreddit, unnest(tokens) AS word FROM valid) GROUP BY year, subreddit
)
SELECT year, subreddit, count(*) AS comments, sum(score) / count(*) AS avg_score,
       CAST(sum(len(tokens)) AS BIGINT) AS total_tokens, any_value(distinct_words) AS distinct_words,
       CAST(max(len(tokens)) AS INTEGER) AS max_tokens, sum(len(tokens)) / count(*) AS mean_tokens
FROM valid JOIN vocab USING (year, subreddit) GROUP BY year, subreddit"""

VOCABULARY_BY_YEAR_SQL = VALID_COMMENTS_SQL + """, used AS (
  SELECT DISTINCT subreddit, year, word FROM (SELECT subreddit, year, unnest(tokens) AS word FROM valid)
), firsts AS (
  SELECT subreddit, word, min(year) AS first_year FROM used GROUP BY subreddit, word
)
SELECT subreddit, year, count(*) AS distinct_words, count(*) FILTER (WHERE year = first_year) AS new_words
FROM used JOIN firsts USING (subreddit, word) GROUP BY subreddit, year"""

WORD_DOCUMENT_FREQUENCY_SQL = VALID_COMMENTS_SQL + """, docs AS (
  SELECT year, subreddit, word, count(*) AS comment_count
  FROM (SELECT year, subreddit, unnest(list_distinct(tokens)) AS word FROM valid) GROUP BY year, subreddit, word
), groups AS (SELECT year, subreddit, count(*) AS comments FROM valid GROUP BY year, subreddit)
SELECT year, subreddit, word, comment_count, comment_count / comments AS share,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY comment_count DESC, word) AS INTEGER) AS rank
FROM docs JOIN groups USING (year, subreddit) QUALIFY rank <= 10"""

DISTINCTIVE_WORDS_TFIDF_SQL = _WORDS_SQL + """, in_year AS (SELECT year, count(*) AS groups FROM totals GROUP BY year),
with_word AS (SELECT year, word, count(*) AS with_word FROM wc GROUP BY year, word)
SELECT year, subreddit, word, occurrences, (occurrences / total) * ln(groups / with_word) AS weight,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY weight DESC, word) AS INTEGER) AS rank
FROM wc JOIN totals USING (year, subreddit) JOIN with_word USING (year, word) JOIN in_year USING (year)
QUALIFY rank <= 10"""

_TREND_SQL = _WORDS_SQL + """, freq AS (
  SELECT year, subreddit, word, occurrences, occurrences / total AS relative_frequency
  FROM wc JOIN totals USING (year, subreddit)
), trend AS (
  SELECT f.year, f.subreddit, f.word, f.occurrences, f.relative_frequency,
         CASE WHEN t.subreddit IS NOT NULL THEN coalesce(p.relative_frequency, 0.0) END AS prev_relative_frequency
  FROM freq f
  LEFT JOIN freq p ON p.year = f.year - 1 AND p.subreddit = f.subreddit AND p.word = f.word
  LEFT JOIN totals t ON t.year = f.year - 1 AND t.subreddit = f.subreddit
)
"""

WORD_TREND_BY_YEAR_SQL = _TREND_SQL + """SELECT year, subreddit, word, relative_frequency, prev_relative_frequency,
       relative_frequency - prev_relative_frequency AS change FROM trend"""

RISING_WORDS_SQL = _TREND_SQL + """SELECT year, subreddit, word, occurrences, relative_frequency - prev_relative_frequency AS change,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY change DESC, word) AS INTEGER) AS rank
FROM trend WHERE prev_relative_frequency IS NOT NULL AND occurrences >= 5 QUALIFY rank <= 10"""

TOP_BIGRAMS_PER_GROUP_SQL = VALID_COMMENTS_SQL + """, bigrams AS (
  SELECT year, subreddit, unnest(list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])) AS bigram
  FROM valid
)
SELECT year, subreddit, bigram, count(*) AS occurrences,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY count(*) DESC, bigram) AS INTEGER) AS rank
FROM bigrams GROUP BY year, subreddit, bigram QUALIFY rank <= 10"""

WORD_COOCCURRENCE_TOP_SQL = VALID_COMMENTS_SQL + """, sets AS (
  SELECT row_number() OVER () AS cid, year, subreddit, list_distinct(tokens) AS words FROM valid
), members AS (SELECT cid, year, subreddit, unnest(words) AS word FROM sets)
SELECT a.year, a.subreddit, a.word AS word_a, b.word AS word_b, count(*) AS comments,
       CAST(row_number() OVER (PARTITION BY a.year, a.subreddit ORDER BY count(*) DESC, a.word, b.word) AS INTEGER) AS rank
FROM members a JOIN members b ON a.cid = b.cid AND a.word < b.word
GROUP BY a.year, a.subreddit, a.word, b.word QUALIFY rank <= 10"""

SCORE_BY_WORD_SQL = VALID_COMMENTS_SQL + """, per_word AS (
  SELECT year, subreddit, word, count(*) AS comments, sum(score) / count(*) AS mean_score
  FROM (SELECT year, subreddit, score, unnest(list_distinct(tokens)) AS word FROM valid)
  GROUP BY year, subreddit, word
)
SELECT year, subreddit, word, comments, mean_score,
       CAST(row_number() OVER (PARTITION BY year, subreddit ORDER BY mean_score DESC, word) AS INTEGER) AS rank
FROM per_word WHERE comments >= 20 AND NOT isnan(mean_score) QUALIFY rank <= 10"""

TOP_COMMUNITIES_PER_YEAR_SQL = VALID_COMMENTS_SQL + """, stats AS (
  SELECT year, subreddit, count(*) AS comments, sum(score) / count(*) AS avg_score FROM valid GROUP BY year, subreddit
), years AS (SELECT year, count(*) AS total FROM valid GROUP BY year)
SELECT year, subreddit, comments, comments / total AS share, avg_score,
       CAST(row_number() OVER (PARTITION BY year ORDER BY comments DESC, subreddit) AS INTEGER) AS rank
FROM stats JOIN years USING (year) QUALIFY rank <= 10"""

# Follows the five most frequent words plus a stop word and a short word,
# as the word_frequency_series job does when given no list.
WORD_FREQUENCY_SERIES_SQL = _WORDS_SQL + """, top_words AS (
  SELECT word FROM (SELECT word, sum(occurrences) AS n FROM wc GROUP BY word ORDER BY n DESC, word LIMIT 5)
), listed AS (SELECT word FROM top_words UNION SELECT 'because' UNION SELECT 'tiny'),
grid AS (SELECT year, subreddit, total, word FROM totals, listed)
SELECT year, subreddit, word, CAST(coalesce(occurrences, 0) AS BIGINT) AS occurrences,
       CAST(total AS BIGINT) AS total_tokens, coalesce(occurrences, 0) / total AS relative_frequency
FROM grid LEFT JOIN wc USING (year, subreddit, word)"""

INCREMENTAL_WORD_COUNTS_SQL = _WORDS_SQL + """SELECT subreddit, word, CAST(sum(occurrences) AS BIGINT) AS occurrences,
       min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS INTEGER) AS years
FROM wc GROUP BY subreddit, word"""

SUBREDDIT_SIMILARITY_SQL = similarity_sql(VALID_COMMENTS_SQL, 0.5)

"""Job entry points over a dataset folder.

Each function takes a session and a folder holding the dataset's Parquet
tables (``raw_comments``, ``comment_feed``, ``report_left``, ...) and returns
a DataFrame. Jobs that must materialize something (a CSV report, a stored
table, a streaming sink) write it under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordstats.functions import tables
from wordstats.models import learning
from wordstats.operators import (
    analytics,
    approx,
    clean,
    compare,
    counts,
    deletions,
    history,
    members,
    ranking,
    replies,
    similarity,
    standouts,
    validate,
)
from wordstats.plans import batch, erasure, incremental, report
from wordstats.sources.comments import RAW_COLUMNS, select_raw_columns
from wordstats.sources.reports import align_report, read_report_csv, write_report_csv
from wordstats.sources.tables import read_table, store_table, table_path
from wordstats.storage import materialize, run_folder
from wordstats.streaming import feed, sittings


INPUT_PARTITIONS = "spark.wordstats.inputPartitions"


def raw_comments(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """The raw comment dump as text: comment_id, year, subreddit, score, body, and the columns named in ``more``.

    The session setting ``spark.wordstats.inputPartitions`` deals the rows out
    to that many tasks, for a dump that Spark cannot split.
    """
    comments = select_raw_columns(read_table(spark, tables_dir, "raw_comments"), (*RAW_COLUMNS, *more))
    partitions = input_partitions(spark)
    return comments.repartition(partitions) if partitions else comments


def input_partitions(spark: SparkSession) -> int | None:
    partitions = spark.conf.get(INPUT_PARTITIONS, None)
    return int(partitions) if partitions else None


def normalized(spark: SparkSession, tables_dir: str, *more: str) -> DataFrame:
    """Valid comments of the dataset's raw dump, typed and tokenized, with the raw columns named in ``more``."""
    return clean.normalize_comments(raw_comments(spark, tables_dir, *more), keep=more)


# Source and cleaning steps.

def read_raw_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw dump's text columns, unchanged: the source step of every report."""
    return raw_comments(spark, tables_dir)


def trim_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw comment's subreddit and body trimmed the way the report compares them."""
    return clean.trim_fields(raw_comments(spark, tables_dir))


def parse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw score with its value under the report's number rules (null if it does not parse)."""
    return clean.parse_scores(raw_comments(spark, tables_dir))


def parse_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw year with its strict 32-bit value (null if it does not parse)."""
    return clean.parse_years(raw_comments(spark, tables_dir))


def drop_malformed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments whose year and score both parse."""
    return clean.drop_malformed_rows(raw_comments(spark, tables_dir))


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments whose trimmed subreddit and body are both non-empty."""
    return clean.drop_blank_rows(raw_comments(spark, tables_dir))


def drop_deleted_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments whose trimmed body is not a deletion marker."""
    return clean.drop_deleted_rows(raw_comments(spark, tables_dir))


def drop_tokenless_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments whose body keeps at least one token, with their token count."""
    return clean.drop_tokenless_comments(raw_comments(spark, tables_dir))


def comment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null body's tokens: the words the report counts."""
    return clean.comment_tokens(raw_comments(spark, tables_dir))


def tokenizer_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each body after every tokenizer stage, to explain why words are kept or lost."""
    return clean.tokenizer_stages(raw_comments(spark, tables_dir))


def normalize_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean comment table every word statistic starts from."""
    return normalized(spark, tables_dir)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows with their reason, written to a quarantine table and read back."""
    return store_table(clean.quarantine_invalid_rows(raw_comments(spark, tables_dir)), run_folder(spark, "quarantine"))


def dropped_rows_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows each validation rule removes, and how many are kept."""
    return clean.dropped_rows_by_reason(raw_comments(spark, tables_dir))


def store_normalized_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalized table written once as Parquet and read back."""
    return store_table(normalized(spark, tables_dir), run_folder(spark, "normalized_comments"))


# Aggregates and the report's building blocks.

def token_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per retained token of each valid comment, with its position."""
    return counts.token_occurrences(normalized(spark, tables_dir))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word per year and community."""
    return counts.word_counts(normalized(spark, tables_dir))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retained tokens per year and community: the relative-frequency denominator."""
    return counts.token_totals(normalized(spark, tables_dir))


def comment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid comments and mean score per year and community."""
    return counts.comment_stats(normalized(spark, tables_dir))


def group_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every group with the group's measures, before ranking."""
    return counts.group_measures(normalized(spark, tables_dir))


def top_n_words_per_group(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The top_n words per year and community by occurrences."""
    wc = counts.word_counts(normalized(spark, tables_dir))
    ranked = ranking.top_n_per_group(wc, counts.GROUP_KEYS, ranking.by_count_then_word(), top_n)
    return ranked.select("year", "subreddit", "word", "occurrences", "rank")


def top_words_report(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The report over the raw table with the cache-free one-pass plan."""
    return report.top_words_report(raw_comments(spark, tables_dir), top_n)


def sort_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report with its 1-based position in published order.

    The report (at most top_n rows per group) is checkpointed first, since
    numbering reads it twice.
    """
    return ranking.with_report_position(materialize(top_words_report(spark, tables_dir)))


def top_words_per_subreddit(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The top-words report with communities as groups across all years."""
    return report.top_words_report(raw_comments(spark, tables_dir), top_n, keys=["subreddit"])


def top_words_per_year(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The top-words report with years as groups across all communities."""
    return report.top_words_report(raw_comments(spark, tables_dir), top_n, keys=["year"])


def top_words_overall(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The most frequent words of the whole corpus."""
    overall = report.top_words_report(raw_comments(spark, tables_dir), top_n, keys=[])
    return overall.select("word", "occurrences", "total_tokens", "relative_frequency", "rank")


# Batch jobs writing the report as CSV.

def _raw_input(tables_dir: str) -> str:
    return table_path(tables_dir, "raw_comments")


def top_words_report_naive(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """Runs the no-sharing job into a fresh folder and returns the typed report it wrote."""
    out = run_folder(spark, "report_naive")
    batch.run_naive_report(spark, _raw_input(tables_dir), out, top_n, fmt="parquet", partitions=input_partitions(spark))
    return _typed_report(read_report_csv(spark, out))


def top_words_report_optimized(
    spark: SparkSession,
    tables_dir: str,
    top_n: int = report.DEFAULT_TOP_N,
    partitions: int = report.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Runs the shared-table job into a fresh folder and returns the typed report it wrote."""
    out = run_folder(spark, "report_optimized")
    batch.run_optimized_report(spark, _raw_input(tables_dir), out, top_n, partitions, fmt="parquet")
    return _typed_report(read_report_csv(spark, out))


def write_report_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the report as one CSV file and returns it read back as text."""
    out = run_folder(spark, "report_csv")
    write_report_csv(top_words_report(spark, tables_dir), out)
    return read_report_csv(spark, out)


def plans_agree_check(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """Runs both report jobs into separate folders and compares the written files as text."""
    naive_out = run_folder(spark, "agree_naive")
    optimized_out = run_folder(spark, "agree_optimized")
    batch.run_naive_report(spark, _raw_input(tables_dir), naive_out, top_n, fmt="parquet", partitions=input_partitions(spark))
    batch.run_optimized_report(spark, _raw_input(tables_dir), optimized_out, top_n, fmt="parquet")
    naive = read_report_csv(spark, naive_out)
    optimized = read_report_csv(spark, optimized_out)
    verdict = compare.compare_tables(naive, optimized, with_row_counts=True)
    return verdict.select(
        F.col("rows_left").alias("report_rows"), "only_left", "only_right", "identical"
    )


def _typed_report(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("year").cast("int").alias("year"),
        "subreddit",
        F.col("comments").cast("bigint").alias("comments"),
        F.col("avg_score").cast("double").alias("avg_score"),
        "word",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("total_tokens").cast("bigint").alias("total_tokens"),
        F.col("relative_frequency").cast("double").alias("relative_frequency"),
        F.col("rank").cast("int").alias("rank"),
    )


# Comparing stored reports.

def _stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return align_report(read_table(spark, tables_dir, name))


def read_stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored report's nine columns as text, aligned by name."""
    return _stored(spark, tables_dir, "report_right")


def compare_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether two stored reports hold the same rows, with the surplus on each side."""
    return compare.compare_tables(_stored(spark, tables_dir, "report_left"), _stored(spark, tables_dir, "report_right"))


def rows_only_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that make two stored reports differ, with their surplus copies."""
    return compare.rows_only_in(_stored(spark, tables_dir, "report_left"), _stored(spark, tables_dir, "report_right"))


def report_diff_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year and community groups in which two stored reports differ."""
    return compare.report_diff_groups(
        _stored(spark, tables_dir, "report_left"), _stored(spark, tables_dir, "report_right")
    )


def compare_reports_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report comparison that ignores number formatting and last-digit float noise."""
    return compare.compare_reports_by_value(
        _stored(spark, tables_dir, "report_left"), _stored(spark, tables_dir, "report_right")
    )


# Word analytics.

def group_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per group: activity, mean score, token volume and vocabulary size."""
    return analytics.group_summary(normalized(spark, tables_dir))


def vocabulary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words per community and year, and how many are new there."""
    return analytics.vocabulary_by_year(normalized(spark, tables_dir))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the words used by the most comments."""
    return analytics.word_document_frequency(normalized(spark, tables_dir))


def distinctive_words_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the words most characteristic of it among its year's communities."""
    return analytics.distinctive_words_tfidf(normalized(spark, tables_dir))


def word_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's relative frequency next to its value a year earlier."""
    return analytics.word_trend_by_year(normalized(spark, tables_dir)).drop("occurrences")


def rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the words whose share grew most since the year before."""
    return analytics.rising_words(normalized(spark, tables_dir))


def top_bigrams_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the most frequent pairs of adjacent words."""
    return analytics.top_bigrams_per_group(normalized(spark, tables_dir))


def word_cooccurrence_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the word pairs found together in the most comments."""
    return analytics.word_cooccurrence_top(normalized(spark, tables_dir))


def score_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the words whose comments score best on average."""
    return analytics.score_by_word(normalized(spark, tables_dir))


def top_communities_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, the most active communities and their share of the year."""
    return analytics.top_communities_per_year(normalized(spark, tables_dir))


def followed_words(spark: SparkSession, tables_dir: str, count: int = 5) -> list[str]:
    """Words to follow when none are given: the corpus's most frequent words, plus
    two that the tokenizer can never produce (a stop word and a short word)."""
    top = top_words_overall(spark, tables_dir, count).select("word").collect()
    return [r.word for r in top] + ["because", "tiny"]


def word_frequency_series(spark: SparkSession, tables_dir: str, words: list[str] | None = None) -> DataFrame:
    """Count and relative frequency of chosen words in every group (default: see followed_words)."""
    chosen = words if words is not None else followed_words(spark, tables_dir)
    return analytics.word_frequency_series(normalized(spark, tables_dir), chosen)


def top_words_report_dedup(spark: SparkSession, tables_dir: str, top_n: int = report.DEFAULT_TOP_N) -> DataFrame:
    """The report after dropping raw rows equal in every column."""
    whole = read_table(spark, tables_dir, "raw_comments")
    return report.top_words_report(select_raw_columns(whole.dropDuplicates()), top_n)


def incremental_word_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges each year's word counts into a stored table in year order; returns the final table."""
    return incremental.merge_all(spark, normalized(spark, tables_dir), run_folder(spark, "word_counts_merge"))


# Authors, replies and communities.

def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_comments").select("comment_id", "parent_id", "author")


def comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment's thread, its depth there and its number of direct replies."""
    return replies.comment_threads(_replies(spark, tables_dir))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors scored by who answers them."""
    return replies.author_influence(_replies(spark, tables_dir))


def related_communities(spark: SparkSession, tables_dir: str, top_n: int = members.TOP_RELATED) -> DataFrame:
    """For each community, the others that share the largest part of their authors with it."""
    return members.related_communities(normalized(spark, tables_dir, "author"), top_n=top_n)


def author_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each year's newcomers to a community comment there again in later years."""
    return members.author_retention(normalized(spark, tables_dir, "author"))


def author_erasure(spark: SparkSession, tables_dir: str, authors: list[str] | None = None) -> DataFrame:
    """The word counts of the stored comments after removing ``authors`` (default: the 100 with the most rows)."""
    folder = run_folder(spark, "erasure")
    erasure.store_comments(normalized(spark, tables_dir, "author"), folder)
    if authors is None:
        listed = materialize(erasure.busiest_authors(read_table(spark, tables_dir, "raw_comments"), 100), "erasure")
    else:
        listed = spark.createDataFrame([(a,) for a in authors], "author string")
    erasure.erase_authors(spark, folder, listed)
    return erasure.stored_word_counts(spark, folder)


def contrast_communities(
    spark: SparkSession, tables_dir: str, community_a: str | None = None, community_b: str | None = None, top_n: int = 10
) -> DataFrame:
    """The words that set two communities apart (default: the two with the most comments), asked from SQL text."""
    comments = materialize(normalized(spark, tables_dir))
    tables.register_contrast_communities(comments)
    if community_a is None or community_b is None:
        largest = comments.groupBy("subreddit").count().orderBy(F.desc("count"), "subreddit").limit(2).collect()
        community_a, community_b = ([r.subreddit for r in largest] + [None, None])[:2]
    chosen = {"a": community_a, "b": community_b, "n": top_n}
    return spark.sql("SELECT * FROM contrast_communities(:a, :b, :n)", args=chosen)


def standout_comments(spark: SparkSession, tables_dir: str, min_z: float = standouts.MIN_Z) -> DataFrame:
    """Comments far above their community's norm, from comments and norms stored by community."""
    standouts.store_scores(normalized(spark, tables_dir), run_folder(spark, "standouts"))
    return standouts.standout_comments(spark, min_z)


def deleted_comment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the feed's deleted comments, and how much more often comments with them are deleted."""
    return deletions.deleted_comment_words(read_table(spark, tables_dir, "comment_feed"))


def edits_on_stale_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edit and deletion of the feed with the version of its comment that was shown at that moment."""
    return history.edits_on_stale_text(read_table(spark, tables_dir, "comment_feed"))


# Approximate statistics.

def approx_top_words_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top words per group from bounded frequent-items sketches."""
    return approx.approx_top_words_per_group(normalized(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per group from mergeable HLL sketches."""
    return approx.approx_vocabulary_size(normalized(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile score per group from KLL sketches."""
    return approx.approx_score_quantiles(normalized(spark, tables_dir))


def sampled_top_words_report(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42, top_n: int = report.DEFAULT_TOP_N
) -> DataFrame:
    """The top-words report over a Bernoulli sample of the raw comments."""
    sampled = approx.sample_comments(raw_comments(spark, tables_dir), fraction, seed)
    return report.top_words_report(sampled, top_n).withColumn("sample_fraction", F.lit(float(fraction)))


# Checks of a stored report.

def validate_stored_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The groups of a stored report that break a report invariant, per rule."""
    return validate.validate_stored_report(_stored(spark, tables_dir, "report_left"))


# Jobs over the live comment feed. Each replays the stored feed as a stream
# into fresh sinks and returns the final state.

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.read_feed_stream(spark, table_path(tables_dir, "comment_feed"))


def feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lands each distinct feed event once, quarantining events without a community."""
    folder = run_folder(spark, "feed_ingest")
    feed.ingest_feed(_feed(spark, tables_dir), f"{folder}/events", f"{folder}/quarantine", f"{folder}/checkpoint")
    return feed.read_appended(spark, f"{folder}/events", feed.FEED_SCHEMA)


def feed_latest_version_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every comment, merged from the feed."""
    folder = run_folder(spark, "feed_current")
    feed.upsert_latest_versions(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/checkpoint")
    return feed.current_comments(spark, f"{folder}/state")


def stream_running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts per community over created comments of the feed."""
    folder = run_folder(spark, "feed_word_counts")
    feed.running_word_counts(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/checkpoint")
    return feed.read_changelog(spark, f"{folder}/state", ["subreddit", "word"], feed.WORD_COUNT_SCHEMA)


def stream_top_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-words report kept current over the feed's edits and deletions."""
    folder = run_folder(spark, "feed_report")
    feed.live_report(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/reports", f"{folder}/checkpoint")
    return feed.latest_report(spark, f"{folder}/reports")


def stream_windowed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly word counts per community on event time, within the lateness limit."""
    folder = run_folder(spark, "feed_window_counts")
    feed.windowed_word_counts(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/checkpoint")
    keys = ["window_start", "subreddit", "word"]
    return feed.read_changelog(spark, f"{folder}/state", keys, feed.WINDOW_WORD_SCHEMA)


def stream_subreddit_activity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute counts of created, edited and deleted comments per community."""
    folder = run_folder(spark, "feed_activity")
    feed.activity_windows(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/checkpoint")
    return feed.read_changelog(spark, f"{folder}/state", ["window_start", "subreddit"], feed.ACTIVITY_SCHEMA)


def stream_late_events_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and change type: events, events over an hour late, worst delay."""
    folder = run_folder(spark, "feed_lateness")
    feed.lateness_audit(_feed(spark, tables_dir), f"{folder}/state", f"{folder}/checkpoint")
    return feed.read_changelog(spark, f"{folder}/state", ["day", "op"], feed.LATENESS_SCHEMA)


def stream_deletion_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long deleted comments of the feed stayed up."""
    folder = run_folder(spark, "feed_deletions")
    sittings.deletion_times(_feed(spark, tables_dir), f"{folder}/pairs", f"{folder}/checkpoint")
    return sittings.read_deletion_times(spark, f"{folder}/pairs")


def stream_author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors' sittings in the feed, from their first comment to the last before a longer pause."""
    folder = run_folder(spark, "feed_sessions")
    sittings.author_sessions(_feed(spark, tables_dir), f"{folder}/sessions", f"{folder}/checkpoint")
    return sittings.read_author_sessions(spark, f"{folder}/sessions")


def stream_trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly word counts from the feed, then words rising sharply in each community's latest hours."""
    counts = stream_windowed_word_counts(spark, tables_dir)
    return feed.trending_words(materialize(counts))


# Learned models.

def subreddit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out predictions of each comment's community; the model and its accuracy are saved."""
    predictions, _ = learning.classify_subreddits(materialize(normalized(spark, tables_dir)), run_folder(spark, "classifier"))
    return predictions


def topic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's mixture over learned topics; the fitted model is saved."""
    return learning.topic_model(materialize(normalized(spark, tables_dir)), run_folder(spark, "topics"))


def community_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities grouped by vocabulary with k-means; the fitted model is saved."""
    return learning.community_clusters(materialize(normalized(spark, tables_dir)), run_folder(spark, "clusters"))


def word_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned vector for each frequent word; the fitted model is saved."""
    tokens = materialize(normalized(spark, tables_dir).select("tokens"))
    return learning.word_embeddings(tokens, run_folder(spark, "word_vectors"))


def similar_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each frequent word, the words with the most similar vectors."""
    vectors = materialize(word_embeddings(spark, tables_dir))
    return learning.similar_words(vectors)


def subreddit_similarity(spark: SparkSession, tables_dir: str, min_cosine: float = 0.5) -> DataFrame:
    """Same-year community pairs whose word counts have cosine at least min_cosine."""
    return similarity.subreddit_similarity(normalized(spark, tables_dir), min_cosine)


def topic_words(spark: SparkSession, tables_dir: str, top_words: int = 10) -> DataFrame:
    """Fits the topic model and lists each topic's most weighted words."""
    folder = run_folder(spark, "topics")
    learning.topic_model(materialize(normalized(spark, tables_dir)), folder)
    return learning.topic_words(spark, folder, top_words)

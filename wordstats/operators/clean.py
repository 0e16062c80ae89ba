"""Validation and normalization of raw comments.

A raw comment is valid when its year and score parse, its trimmed community
and body are non-empty, its trimmed body is not a deletion marker, and its
body keeps at least one token. :func:`normalize_comments` keeps exactly the
valid rows, typed and tokenized; :func:`quarantine_invalid_rows` gives every
other row with the first rule it fails. Repeated rows are never merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordstats.functions.numbers import parse_score, parse_year
from wordstats.functions.text import DEFAULT_MIN_LENGTH, STOP_WORDS, tokenize, tokenizer_stage_columns, trim_text

# Bodies that mark a deleted or removed comment (compared after trimming, case-sensitive).
DELETION_MARKERS = ("[deleted]", "[removed]")

# Reasons a raw row is left out, in the order the checks run.
DROP_REASONS = ("bad_year", "bad_score", "blank_subreddit", "blank_body", "deleted_body", "no_tokens")
KEPT = "kept"


def trimmed_or_empty(col: str) -> Column:
    """The column trimmed of U+0000-U+0020 at both ends, with null as ``""``."""
    return F.coalesce(trim_text(col), F.lit(""))


def trim_fields(raw: DataFrame) -> DataFrame:
    """comment_id with the trimmed subreddit and body, null turned into ``""``."""
    return raw.select(
        "comment_id",
        trimmed_or_empty("subreddit").alias("subreddit"),
        trimmed_or_empty("body").alias("body"),
    )


def parse_scores(raw: DataFrame) -> DataFrame:
    """comment_id, the raw score text and its parsed value (null if it does not parse)."""
    return raw.select("comment_id", F.col("score").alias("score_text"), parse_score("score").alias("score"))


def parse_years(raw: DataFrame) -> DataFrame:
    """comment_id, the raw year text and its strict 32-bit value (null if it does not parse)."""
    return raw.select("comment_id", F.col("year").alias("year_text"), parse_year("year").alias("year"))


def drop_malformed_rows(raw: DataFrame) -> DataFrame:
    """Rows whose year and score both parse, with the parsed values."""
    parsed = raw.select("comment_id", parse_year("year").alias("year"), parse_score("score").alias("score"))
    return parsed.where(F.col("year").isNotNull() & F.col("score").isNotNull())


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """Rows whose trimmed subreddit and trimmed body are both non-empty."""
    return trim_fields(raw).where((F.col("subreddit") != "") & (F.col("body") != ""))


def drop_deleted_rows(raw: DataFrame, markers: Iterable[str] = DELETION_MARKERS) -> DataFrame:
    """Rows whose trimmed body is not exactly a deletion marker; empty bodies stay."""
    trimmed = raw.select("comment_id", trimmed_or_empty("body").alias("body"))
    return trimmed.where(~F.col("body").isin(list(markers)))


def comment_tokens(
    raw: DataFrame, min_length: int = DEFAULT_MIN_LENGTH, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """comment_id and the tokens of every non-null body (possibly empty)."""
    return raw.where(F.col("body").isNotNull()).select(
        "comment_id", tokenize("body", min_length, stop_words).alias("tokens")
    )


def once(value: Column) -> Column:
    """``value`` from a generator, so that a later filter on it does not compute it a second time."""
    return F.explode(F.array(value))


def drop_tokenless_comments(
    raw: DataFrame, min_length: int = DEFAULT_MIN_LENGTH, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """comment_id and token count of every row whose body keeps a token."""
    tokenized = raw.select("comment_id", once(tokenize("body", min_length, stop_words)).alias("tokens"))
    return tokenized.where(F.size("tokens") > 0).select("comment_id", F.size("tokens").alias("n_tokens"))


def tokenizer_stages(
    raw: DataFrame, min_length: int = DEFAULT_MIN_LENGTH, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Each non-null body after every tokenizer stage, to explain kept and lost words."""
    stages = tokenizer_stage_columns("body", min_length, stop_words)
    return raw.where(F.col("body").isNotNull()).select(
        "comment_id", *[column.alias(name) for name, column in stages.items()]
    )


def _typed(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return raw.select(
        "comment_id",
        parse_year("year").alias("year"),
        trimmed_or_empty("subreddit").alias("subreddit"),
        parse_score("score").alias("score"),
        trimmed_or_empty("body").alias("body"),
        *keep,
    )


def _passes_cheap_checks(markers: Iterable[str]) -> Column:
    return (
        F.col("year").isNotNull()
        & F.col("score").isNotNull()
        & (F.col("subreddit") != "")
        & (F.col("body") != "")
        & ~F.col("body").isin(list(markers))
    )


def valid_typed_comments(raw: DataFrame, markers: Iterable[str] = DELETION_MARKERS, keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows passing every check except the token one, body still as text."""
    return _typed(raw, keep).where(_passes_cheap_checks(markers))


def with_tokens(typed: DataFrame, min_length: int = DEFAULT_MIN_LENGTH, stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Rows of :func:`valid_typed_comments` with their body's tokens in its place.

    Tokens may be empty here; :func:`normalize_comments` drops those rows.
    Plans that explode tokens can skip that filter, since an empty token list
    yields no row.
    """
    return typed.select("comment_id", "year", "subreddit", "score", tokenize("body", min_length, stop_words).alias("tokens"))


def normalize_comments(
    raw: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    stop_words: Iterable[str] = STOP_WORDS,
    markers: Iterable[str] = DELETION_MARKERS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The clean comment table: comment_id, year, subreddit, score, tokens.

    One row per valid raw row; duplicates stay. ``tokens`` is never empty.
    Columns of ``raw`` named in ``keep`` are carried along unchanged.
    """
    tokens = once(tokenize("body", min_length, stop_words)).alias("tokens")
    typed = valid_typed_comments(raw, markers, keep).select("comment_id", "year", "subreddit", "score", tokens, *keep)
    return typed.where(F.size("tokens") > 0)


def drop_reason(
    min_length: int = DEFAULT_MIN_LENGTH,
    stop_words: Iterable[str] = STOP_WORDS,
    markers: Iterable[str] = DELETION_MARKERS,
) -> Column:
    """The first failing check of a raw row, or ``kept``.

    Branches are evaluated lazily, so only rows passing the cheap checks are
    tokenized.
    """
    body = trimmed_or_empty("body")
    return (
        F.when(parse_year("year").isNull(), "bad_year")
        .when(parse_score("score").isNull(), "bad_score")
        .when(trimmed_or_empty("subreddit") == "", "blank_subreddit")
        .when(body == "", "blank_body")
        .when(body.isin(list(markers)), "deleted_body")
        .when(F.size(tokenize(body, min_length, stop_words)) == 0, "no_tokens")
        .otherwise(F.lit(KEPT))
    )


def quarantine_invalid_rows(raw: DataFrame, **rules) -> DataFrame:
    """Every raw row the report ignores, unchanged, with the first rule it fails."""
    tagged = raw.select("comment_id", "year", "subreddit", "score", "body", drop_reason(**rules).alias("reason"))
    return tagged.where(F.col("reason") != KEPT)


def dropped_rows_by_reason(raw: DataFrame, **rules) -> DataFrame:
    """Raw rows per drop reason (plus ``kept``), with their share of all raw rows.

    The aggregate has at most seven rows, so the total is a window over that
    tiny result rather than a second pass over the input.
    """
    counts = raw.select(drop_reason(**rules).alias("reason")).groupBy("reason").agg(F.count("*").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("reason", "rows", (F.col("rows") / total).alias("share"))


# DuckDB statement of the cleaning rules over a ``raw_comments`` view, used by
# the tests as an independent check. DuckDB's regex engine lacks the
# look-arounds of the Spark tokenizer and lowercases U+0130 to a plain "i", so
# the statement spells the rules out step by step.
RAW_PARSED_SQL = r"""
raw_parsed AS (
  SELECT comment_id, author,
         CASE WHEN regexp_full_match(year, '[+-]?[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
         coalesce(regexp_replace(subreddit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS subreddit,
         CASE WHEN regexp_full_match(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN TRY_CAST(regexp_replace(regexp_replace(score, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                           '[fFdD]$', '') AS DOUBLE) END AS score,
         coalesce(regexp_replace(body, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS body
  FROM raw_comments
)"""

TOKENS_SQL = r"""list_filter(
           regexp_extract_all(
             regexp_replace(lower(replace({body}, chr(304), 'i' || chr(775))),
                            'http[^ \t\n\x0B\f\r]+', ' ', 'g'),
             '[a-z]{{5,}}'),
           lambda t: t NOT IN ('these', 'those', 'where', 'about', 'their', 'because',
                               'other', 'really', 'still', 'deleted', 'removed', 'https'))"""

VALID_COMMENTS_SQL = (
    "WITH "
    + RAW_PARSED_SQL
    + r""",
valid AS (
  SELECT comment_id, year, subreddit, score, tokens, author FROM (
    SELECT comment_id, year, subreddit, score, author, """
    + TOKENS_SQL.format(body="body")
    + r""" AS tokens
    FROM raw_parsed
    WHERE year IS NOT NULL AND score IS NOT NULL AND subreddit <> ''
      AND body NOT IN ('', '[deleted]', '[removed]'))
  WHERE len(tokens) > 0
)
"""
)

NORMALIZE_COMMENTS_SQL = VALID_COMMENTS_SQL + "SELECT comment_id, year, subreddit, score, tokens FROM valid"

RAW_COMMENTS_SQL = "SELECT comment_id, year, subreddit, score, body FROM raw_comments"

TRIM_FIELDS_SQL = "WITH " + RAW_PARSED_SQL + "\nSELECT comment_id, subreddit, body FROM raw_parsed"

PARSE_SCORES_SQL = (
    "WITH " + RAW_PARSED_SQL + "\nSELECT p.comment_id, r.score AS score_text, p.score"
    " FROM raw_parsed p POSITIONAL JOIN raw_comments r"
)

PARSE_YEARS_SQL = (
    "WITH " + RAW_PARSED_SQL + "\nSELECT p.comment_id, r.year AS year_text, p.year"
    " FROM raw_parsed p POSITIONAL JOIN raw_comments r"
)

DROP_MALFORMED_ROWS_SQL = (
    "WITH " + RAW_PARSED_SQL + "\nSELECT comment_id, year, score FROM raw_parsed"
    " WHERE year IS NOT NULL AND score IS NOT NULL"
)

DROP_BLANK_ROWS_SQL = (
    "WITH " + RAW_PARSED_SQL + "\nSELECT comment_id, subreddit, body FROM raw_parsed"
    " WHERE subreddit <> '' AND body <> ''"
)

DROP_DELETED_ROWS_SQL = (
    "WITH " + RAW_PARSED_SQL + "\nSELECT comment_id, body FROM raw_parsed"
    " WHERE body NOT IN ('[deleted]', '[removed]')"
)

COMMENT_TOKENS_SQL = (
    "SELECT comment_id, " + TOKENS_SQL.format(body="body") + " AS tokens FROM raw_comments WHERE body IS NOT NULL"
)

DROP_TOKENLESS_COMMENTS_SQL = (
    "SELECT comment_id, CAST(len(tokens) AS INTEGER) AS n_tokens FROM (" + COMMENT_TOKENS_SQL + ") WHERE len(tokens) > 0"
)

_REASONS_SQL = (
    "WITH " + RAW_PARSED_SQL + r""",
reasons AS (
  SELECT r.comment_id, r.year, r.subreddit, r.score, r.body,
         CASE WHEN p.year IS NULL THEN 'bad_year'
              WHEN p.score IS NULL THEN 'bad_score'
              WHEN p.subreddit = '' THEN 'blank_subreddit'
              WHEN p.body = '' THEN 'blank_body'
              WHEN p.body IN ('[deleted]', '[removed]') THEN 'deleted_body'
              WHEN len(""" + TOKENS_SQL.format(body="p.body") + r""") = 0 THEN 'no_tokens'
              ELSE 'kept' END AS reason
  FROM raw_parsed p POSITIONAL JOIN raw_comments r
)
"""
)

QUARANTINE_INVALID_ROWS_SQL = (
    _REASONS_SQL + "SELECT comment_id, year, subreddit, score, body, reason FROM reasons WHERE reason <> 'kept'"
)

DROPPED_ROWS_BY_REASON_SQL = (
    _REASONS_SQL
    + "SELECT reason, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM reasons GROUP BY reason"
)

TOKENIZER_STAGES_SQL = r"""WITH s1 AS (
  SELECT comment_id, lower(replace(body, chr(304), 'i' || chr(775))) AS lowered FROM raw_comments WHERE body IS NOT NULL
), s2 AS (
  SELECT *, regexp_replace(lowered, 'http[^ \t\n\x0B\f\r]+', ' ', 'g') AS no_links FROM s1
), s3 AS (
  SELECT *, regexp_replace(no_links, '[^a-z \t\n\x0B\f\r]', ' ', 'g') AS letters_only FROM s2
), s4 AS (
  SELECT *, list_filter(regexp_split_to_array(letters_only, '[ \t\n\x0B\f\r]+'), lambda w: w <> '') AS words FROM s3
), s5 AS (
  SELECT *, list_filter(words, lambda w: length(w) >= 5) AS long_words FROM s4
)
SELECT comment_id, lowered, no_links, letters_only, words, long_words,
       list_filter(long_words, lambda t: t NOT IN ('these', 'those', 'where', 'about', 'their', 'because',
                                                   'other', 'really', 'still', 'deleted', 'removed', 'https')) AS tokens
FROM s5"""

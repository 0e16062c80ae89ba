"""Streams that relate events of the comment feed to each other: how long comments stayed up, and authors' sittings.

Events come in any order, up to MAX_LATENESS after they happened; later ones
are left out. The watermark trails the newest event by a day more, since files
keep the order of arrival only roughly. State is kept for events and sessions
that an event can still meet, and given up behind the watermark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from wordstats.operators.replies import real_author
from wordstats.streaming.feed import changelog_writer, read_appended, read_changelog, run_until_drained, trimmed_subreddit, write_batch_folder

MAX_LATENESS = "96 HOURS"
WATERMARK_DELAY = "5 days"


def timely_events(events: DataFrame) -> DataFrame:
    """Distinct events that arrived in time, with a watermark on when they happened."""
    timely = events.where(F.col("arrived_at") <= F.col("event_time") + F.expr(f"INTERVAL {MAX_LATENESS}"))
    return timely.withWatermark("event_time", WATERMARK_DELAY).dropDuplicatesWithinWatermark(["event_id"])


# How long deleted comments stayed up.

DELETION_SCHEMA = StructType(
    [
        StructField("create_event_id", LongType()),
        StructField("delete_event_id", LongType()),
        StructField("comment_id", LongType()),
        StructField("subreddit", StringType()),
        StructField("created_time", TimestampType()),
        StructField("deleted_time", TimestampType()),
        StructField("seconds_up", DoubleType()),
    ]
)
LONGEST_UP = "168 HOURS"


def deletion_times(events: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery | None:
    """Match each deletion to the creation of its comment within LONGEST_UP, into the table read by :func:`read_deletion_times`.

    Both sides wait for each other, whichever arrives first. A creation is
    forgotten once no deletion can be in reach of it, a deletion once no earlier
    creation can arrive.
    """
    timely = timely_events(events)
    created = timely.where("op = 'create'").select(
        F.col("event_id").alias("create_event_id"), "comment_id", "subreddit", F.col("event_time").alias("created_time")
    )
    deleted = timely.where("op = 'delete'").select(
        F.col("event_id").alias("delete_event_id"), F.col("comment_id").alias("deleted_id"), F.col("event_time").alias("deleted_time")
    )
    within = F.expr(f"comment_id = deleted_id AND deleted_time >= created_time AND deleted_time <= created_time + INTERVAL {LONGEST_UP}")
    seconds = (F.unix_micros("deleted_time") - F.unix_micros("created_time")) / 1_000_000
    pairs = created.join(deleted, within).withColumn("seconds_up", seconds).select(*DELETION_SCHEMA.names)
    return run_until_drained(pairs, lambda batch, n: write_batch_folder(batch, table, n), checkpoint, processing_time=processing_time)


def read_deletion_times(spark: SparkSession, table: str) -> DataFrame:
    return read_appended(spark, table, DELETION_SCHEMA)


# Authors' sittings.

SESSION_SCHEMA = StructType(
    [
        StructField("author", StringType()),
        StructField("session_start", TimestampType()),
        StructField("session_end", TimestampType()),
        StructField("comments", LongType()),
        StructField("communities", LongType()),
    ]
)
SESSION_KEYS = ["author", "session_start"]
#: An author's comments belong to one session while at most this many minutes lie between them.
SESSION_GAP = 30
_CHANGED = "author string, start bigint, end bigint, comments bigint, communities bigint"
_STATE = "starts array<bigint>, ends array<bigint>, comments array<bigint>, communities array<array<string>>"


@dataclass
class Session:
    """An author's comments between two times, in microseconds."""

    start: int
    end: int
    comments: int
    communities: set[str] = field(default_factory=set)


def merge_sessions(sessions: Iterable[Session], gap: int) -> list[Session]:
    """New sessions in order, with those joined that lie at most ``gap`` apart."""
    merged: list[Session] = []
    for s in sorted(sessions, key=lambda s: s.start):
        if merged and s.start - merged[-1].end <= gap:
            last = merged[-1]
            last.end = max(last.end, s.end)
            last.comments += s.comments
            last.communities |= s.communities
        else:
            merged.append(Session(s.start, s.end, s.comments, set(s.communities)))
    return merged


def author_sessions(
    events: DataFrame, table: str, checkpoint: str, processing_time: str | None = None, gap_minutes: int = SESSION_GAP
) -> StreamingQuery | None:
    """Follow each author's sessions of new comments, into the table read by :func:`read_author_sessions`.

    An author's state has the sessions that an event can still join. A late
    event takes its place by when it happened and can join two sessions; the
    later one's row is then taken back by one without comments. A timer drops
    sessions that ended longer than the gap before the watermark.
    """
    gap = gap_minutes * 60_000_000

    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = [Session(s, e, n, set(c)) for s, e, n, c in zip(*state.get, strict=True)] if state.exists else []
        sessions = known
        if not state.hasTimedOut:
            for batch in batches:
                comments = zip(batch["at"].tolist(), batch["community"].tolist(), strict=True)
                sessions = merge_sessions([*sessions, *(Session(at, at, 1, {c} if c else set()) for at, c in comments)], gap)
            before = {s.start: s for s in known}
            changed = [(s.start, s.end, s.comments, len(s.communities)) for s in sessions if before.pop(s.start, None) != s]
            changed += [(start, start, 0, 0) for start in before]
            yield pd.DataFrame([(*key, *row) for row in changed], columns=["author", "start", "end", "comments", "communities"])
        watermark = state.getCurrentWatermarkMs()
        sessions = [s for s in sessions if (s.end + gap) // 1000 >= watermark]
        if sessions:
            columns = zip(*[(s.start, s.end, s.comments, sorted(s.communities)) for s in sessions], strict=True)
            state.update(tuple(map(list, columns)))
            state.setTimeoutTimestamp(max(min(s.end + gap for s in sessions) // 1000, watermark) + 1)
        elif state.exists:
            state.remove()

    counted = timely_events(events.where("op = 'create'").withColumn("author", real_author()).where("author is not null"))
    community = F.when(trimmed_subreddit() != "", trimmed_subreddit())
    placed = counted.select("author", "event_time", F.unix_micros("event_time").alias("at"), community.alias("community"))
    changes = placed.groupBy("author").applyInPandasWithState(follow, _CHANGED, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    rows = changes.select(
        "author", F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("end").alias("session_end"), "comments", "communities"
    )
    write = changelog_writer(table, SESSION_KEYS, SESSION_SCHEMA)
    return run_until_drained(rows, write, checkpoint, "update", processing_time=processing_time)


def read_author_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Every session so far, also those still open."""
    return read_changelog(spark, table, SESSION_KEYS, SESSION_SCHEMA).where("comments > 0")


# The final state of both in DuckDB, over all events at once.
_TIMELY_SQL = r"""WITH feed AS (
  SELECT DISTINCT *, regexp_replace(subreddit, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS community
  FROM comment_feed WHERE arrived_at <= event_time + INTERVAL 96 HOURS
)"""

DELETION_TIMES_SQL = _TIMELY_SQL + """
SELECT c.event_id AS create_event_id, d.event_id AS delete_event_id, c.comment_id, c.subreddit,
       c.event_time AS created_time, d.event_time AS deleted_time, (epoch_us(d.event_time) - epoch_us(c.event_time)) / 1000000 AS seconds_up
FROM feed c JOIN feed d ON c.comment_id = d.comment_id AND c.op = 'create' AND d.op = 'delete'
  AND d.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 168 HOURS"""

AUTHOR_SESSIONS_SQL = _TIMELY_SQL + f""", placed AS (
  SELECT author, event_time, nullif(community, '') AS community,
         event_time - lag(event_time) OVER (PARTITION BY author ORDER BY event_time) <= INTERVAL {SESSION_GAP} MINUTES AS joins
  FROM feed WHERE op = 'create' AND author NOT IN ('', '[deleted]')
), numbered AS (
  SELECT *, count(*) FILTER (joins IS NOT TRUE) OVER (PARTITION BY author ORDER BY event_time, joins) AS session FROM placed
)
SELECT author, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS comments, count(DISTINCT community) AS communities
FROM numbered GROUP BY author, session"""

"""The version shown at each change against brute force, and the layout of tables stored by community."""

import random
from datetime import datetime, timedelta

import pytest

from wordstats.functions import tables
from wordstats.operators import history, standouts

NORMALIZED = "comment_id string, year int, subreddit string, score double, tokens array<string>"
EVENT = "event_id bigint, comment_id bigint, version int, op string, body string, event_time timestamp, arrived_at timestamp"


@pytest.mark.parametrize("slice_seconds", [40, 86_400])
def test_shown_version_equals_brute_force(spark, slice_seconds):
    dice = random.Random(6)
    at = lambda s: datetime(2015, 1, 1) + timedelta(seconds=s)
    rows = []
    for i in range(600):
        happened = dice.randrange(300)
        # Made-up delays: some events arrive at once, and some clocks run ahead.
        arrived = happened + dice.choice([0, 0, 1, 5, 50, -3])
        comment = 0 if i % 3 else dice.randrange(60)
        rows.append((i, comment, dice.randrange(1, 12), dice.choice(["create", "edit", "delete"]), f"text {i}", at(happened), at(arrived)))
    want = []
    for e in rows:
        if e[3] != "create":
            others = [o for o in rows if o[1] == e[1] and o[0] != e[0] and o[6] <= e[5]]
            shown = max(others, key=lambda o: (o[2], o[6], o[0]), default=None)
            want.append((e[0], e[1], e[2], e[5], shown and shown[2], shown and shown[4], shown is None or shown[2] < e[2] - 1))
    events = spark.createDataFrame(rows + rows[:100], EVENT)
    got = history.edits_on_stale_text(events, slice_seconds).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def scores(spark, rows):
    return spark.createDataFrame([(f"c{i}", year, s, float(x), ["hello"]) for i, (s, year, x) in enumerate(rows)], NORMALIZED)


def test_join_of_stored_tables_moves_no_rows(spark, scratch):
    rows = [("big", 2014, i % 7) for i in range(500)] + [("big", 2014, 500), ("flat", 2014, 3), ("flat", 2014, 3), ("big", 2015, "nan"), ("big", 2015, 2e9)]
    for _ in range(2):  # the second run replaces the tables of the first
        standouts.store_scores(scores(spark, rows), scratch, buckets=4, parts=3)
        found = standouts.standout_comments(spark)
        assert [(r.comment_id, r.score) for r in found.collect()] == [("c500", 500.0)]
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert spark.table(standouts.COMMENTS).where("subreddit = 'big'").select("part").distinct().count() == 3


def test_contrast_is_called_from_sql_text(spark):
    rows = [("x", 2014, ["apple", "apple", "plain"]), ("y", 2014, ["plums", "plain"]), ("y", 2015, ["plums", "other"]), ("z", 2015, ["zebra"])]
    tables.register_contrast_communities(spark.createDataFrame([(f"c{i}", year, s, 1.0, t) for i, (s, year, t) in enumerate(rows)], NORMALIZED))
    ask = lambda a, b: {(r.word, r.side, r.rank) for r in spark.sql(f"SELECT * FROM contrast_communities('{a}', '{b}', 1) ORDER BY side").collect()}
    assert ask("x", "y") == {("apple", "a", 1), ("plums", "b", 1)}
    assert ask("y", "x") == {("apple", "b", 1), ("plums", "a", 1)}
    assert ask("x", "x") == ask("x", "nowhere") == set()

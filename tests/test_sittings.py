"""Deletion times and author sessions over a feed that arrives in many files, with a restart in between."""

import os
import random
from datetime import datetime, timedelta

import pytest
from wordstats.streaming import sittings

T0 = datetime(2016, 1, 1)
JOBS = {
    "deletions": (sittings.deletion_times, sittings.read_deletion_times, sittings.DELETION_TIMES_SQL),
    "sessions": (sittings.author_sessions, sittings.read_author_sessions, sittings.AUTHOR_SESSIONS_SQL),
}


def made_up_events():
    """Two months of events in order of arrival: some late, some much too late, some delivered twice."""
    dice = random.Random(8)
    rows = []
    for i in range(400):
        created = T0 + timedelta(minutes=dice.choice([0, 10, 30, 31, 200]) + 215 * i)
        author = dice.choice(["ann", "bob", "cy", None, "[deleted]"])
        late = timedelta(minutes=dice.choice([0, 1, 1, 600, 5000, 9000]))
        event = (10 * i, i, 1, "create", dice.choice(["a", " a", "b", "", None]), author, "text", 1, created, created, created + late)
        rows += [event] * dice.choice([1, 1, 2])
        if dice.random() < 0.5:
            gone = created + timedelta(hours=dice.choice([0, 1, 100, 168, 169]), microseconds=dice.choice([0, 1]))
            rows.append((10 * i + 1, i, 2, "delete", None, None, None, None, created, gone, gone + timedelta(minutes=dice.choice([0, 3000]))))
    return sorted(rows, key=lambda r: (r[10], r[0]))


def kept_state(spark, checkpoint, operator):
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)


def test_merging_joins_sessions_that_a_late_event_connects():
    apart = [sittings.Session(0, 10, 2, {"a"}), sittings.Session(50, 60, 1, {"b"})]
    assert sittings.merge_sessions(apart, 30) == apart
    assert sittings.merge_sessions([*apart, sittings.Session(30, 30, 1)], 20) == [sittings.Session(0, 60, 4, {"a", "b"})]

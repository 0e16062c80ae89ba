"""Erased authors leave nothing behind, also when an erasure stops half-way."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordstats.plans import erasure


def stored(spark, scratch, shards=8):
    """Made-up comments of twelve authors, an unnamed half among them."""
    dice = random.Random(3)
    names = [f"u{i}" for i in range(12)] + [None, "", "[deleted]"] * 4
    words = ["apple", "bread", "candy", "dates"]
    rows = [(f"c{i % 150}", 2010 + i % 2, f"s{i % 3}", 1.0, dice.choices(words, k=3), dice.choice(names)) for i in range(200)]
    schema = erasure.COMMENTS_SCHEMA.removesuffix(", shard int")
    erasure.store_comments(spark.createDataFrame(rows, schema), scratch, shards)
    return rows


def check(spark, folder, rows, gone):
    left = [r for r in rows if r[5] not in gone]
    got = erasure.stored_comments(spark, folder).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, left))
    counts = {(r.year, r.subreddit, r.word): r.occurrences for r in erasure.stored_word_counts(spark, folder).collect()}
    assert counts == Counter((r[1], r[2], w) for r in left for w in r[4])


def names(spark, *found):
    return spark.createDataFrame([(n,) for n in found], "author string")


def test_erasing_again_or_unknown_names_changes_nothing(spark, scratch):
    rows = stored(spark, scratch)
    check(spark, scratch, rows, set())
    erasure.erase_authors(spark, scratch, names(spark, "nobody", "U1", None, "", "[deleted]"))
    check(spark, scratch, rows, set())
    for _ in range(2):
        erasure.erase_authors(spark, scratch, names(spark, "u1", "u2", "u1"))
        check(spark, scratch, rows, {"u1", "u2"})


def test_a_shard_can_lose_all_its_comments(spark, scratch):
    comments = spark.createDataFrame([("c1", 2010, "s", 1.0, ["apple"], "u1")], erasure.COMMENTS_SCHEMA.removesuffix(", shard int"))
    erasure.store_comments(comments, scratch)
    erasure.erase_authors(spark, scratch, names(spark, "u1"))
    assert erasure.stored_comments(spark, scratch).isEmpty() and erasure.stored_word_counts(spark, scratch).isEmpty()


def test_tasks_group_a_bounded_number_of_words(spark, scratch, monkeypatch):
    monkeypatch.setattr(erasure, "ROWS_PER_TASK", 100)
    # Made-up comments with 4,000 different words.
    rows = [(f"c{i}", 2010, "s", 1.0, [f"word{i}x{j}" for j in range(20)], f"u{i}") for i in range(200)]
    erasure.store_comments(spark.createDataFrame(rows, erasure.COMMENTS_SCHEMA.removesuffix(", shard int")), scratch)
    stored = erasure._read(spark, scratch, "comments", erasure.COMMENTS_SCHEMA).where("year is not null")
    for counts in (erasure._count_words(stored), erasure.stored_word_counts(spark, scratch)):
        sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 200


@pytest.mark.parametrize("stop_in", ["_replace_shards", "_count_shards", "_set_progress"])
def test_a_stopped_erasure_is_finished_by_the_next(spark, scratch, monkeypatch, stop_in):
    rows = stored(spark, scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(erasure, stop_in, stop)
        with pytest.raises(InterruptedError):
            erasure.erase_authors(spark, scratch, names(spark, "u3", "u4"))
    erasure.erase_authors(spark, scratch, names(spark, "u3", "u4", "u5"))
    check(spark, scratch, rows, {"u3", "u4", "u5"})

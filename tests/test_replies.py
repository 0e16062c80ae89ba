"""Threads, influence and related communities against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np

from wordstats import jobs
from wordstats.operators import members, replies

COMMENT = "comment_id string, parent_id string, author string"


def threads(spark, rows):
    found = replies.comment_threads(spark.createDataFrame([(*r, "x") for r in rows], COMMENT)).collect()
    assert len({r.comment_id for r in found}) == len(found)
    return {r.comment_id: (r.thread_id, r.depth, r.replies) for r in found}


def test_long_chains_take_few_rounds_and_circles_have_no_thread(spark, monkeypatch):
    written = []
    monkeypatch.setattr(replies, "materialize", lambda df, job, keep=replies.materialize: written.append(job) or keep(df, job))
    chain = [(f"c{i}", f"c{i - 1}" if i else "post") for i in range(1000)]
    circle = [("a", "b"), ("b", "a"), ("self", "self"), ("into", "a")]
    got = threads(spark, chain + circle + [("top", None), ("reply", "top"), ("reply", None), ("reply", "zzz")])
    assert all(got[f"c{i}"] == ("post", i + 1, int(i < 999)) for i in range(1000))
    assert got["a"] == (None, None, 2) and got["b"] == (None, None, 1) and got["self"] == (None, None, 1) and got["into"] == (None, None, 0)
    assert got["top"] == ("top", 0, 1) and got["reply"] == ("top", 1, 0)
    assert len(written) <= 14


def test_no_comments_have_no_threads_and_no_influence(spark):
    assert threads(spark, []) == {}
    assert replies.author_influence(spark.createDataFrame([], COMMENT)).count() == 0


def solved_influence(pairs):
    """The influences from the linear equations, solved at once."""
    authors = sorted({a for pair in pairs for a in pair})
    at = {a: i for i, a in enumerate(authors)}
    moves = np.zeros((len(authors), len(authors)))
    for (a, b), n in pairs.items():
        moves[at[b], at[a]] = n
    written = moves.sum(axis=0)
    moves[:, written == 0] = 1
    moves /= moves.sum(axis=0)
    found = np.linalg.solve(np.eye(len(authors)) - 0.85 * moves, np.full(len(authors), 0.15 / len(authors)))
    return dict(zip(authors, found, strict=True))


def test_influence_equals_the_solved_equations(spark):
    dice = random.Random(4)
    names = [f"u{i}" for i in range(60)] + ["star"] * 30 + ["[deleted]", "", None]
    rows = [(f"c{i}", f"c{dice.randrange(i)}" if i and dice.random() < 0.8 else "post", dice.choice(names)) for i in range(600)]
    rows += rows[:50] + [("c7", None, "zz")]
    parent, author = {}, {}
    for c, p, a in rows:
        parent[c] = min(x for x in (parent.get(c), p, "~") if x is not None)
        author[c] = min(x for x in (author.get(c), a, "~") if x not in (None, "", "[deleted]"))
    pairs = Counter((author[c], author[p]) for c, p in parent.items() if p in author and "~" not in (author[c], author[p]) and author[c] != author[p])
    got = replies.author_influence(spark.createDataFrame(rows, COMMENT)).collect()
    want = solved_influence(pairs)
    assert {r.author for r in got} == set(want)
    assert all(abs(r.influence / want[r.author] - 1) < 0.005 for r in got)
    assert abs(sum(r.influence for r in got) - 1) < 1e-9
    assert all(r.replies_written == sum(n for (a, _), n in pairs.items() if a == r.author) for r in got)
    assert all(r.replies_received == sum(n for (_, b), n in pairs.items() if b == r.author) for r in got)


def test_related_communities_with_authors_nearly_everywhere(spark):
    dice = random.Random(5)
    rows = [(f"s{dice.randrange(40)}", f"u{dice.randrange(150)}") for _ in range(900)]
    rows += [(f"s{i}", f"busy{k}") for k in range(6) for i in range(40) if dice.random() < 0.9] + [("s1", None), ("s2", ""), ("s2", "[deleted]")]
    who = defaultdict(set)
    for s, a in rows:
        if a not in (None, "", "[deleted]"):
            who[s].add(a)
    want = []
    for s, own in who.items():
        others = [(-len(own & w) / len(own | w), o, len(own & w)) for o, w in who.items() if o != s and len(own & w) >= 2]
        want += [(s, o, n, -share, rank) for rank, (share, o, n) in enumerate(sorted(others)[:3], 1)]
    comments = spark.createDataFrame(rows, "subreddit string, author string")
    for part_size in (5, 1000):
        got = members.related_communities(comments, top_n=3, part_size=part_size)
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_one_busy_author_is_dealt_to_many_groups(spark):
    everywhere = spark.range(100).selectExpr("'busy' as author", "10L as parts", "'s' || id as subreddit", "1L as size", "0D as floor")
    shared = members.shared_counts(everywhere)
    assert shared.count() == 100 * 99 // 2 and shared.where("shared_authors <> 1").count() == 0


def test_queries_run_over_the_odd_tables(spark, data_dir):
    assert jobs.author_influence(spark, f"{data_dir}/odd").count() > 0

"""Word pairs are counted where a group's comments lie together."""

import random
from collections import Counter
from itertools import combinations

from wordstats.operators import analytics


def test_top_pairs_do_not_depend_on_parts_and_seeds(spark):
    dice = random.Random(8)
    words = [f"word{i:02d}" for i in range(40)]
    # Made-up comments: one large group, some small ones and some with a single comment.
    groups = ["large"] * 120 + ["small1", "small2"] * 6 + ["once1", "once2", "once3"]
    rows = [(2014, g, dice.choices(words, weights=range(1, 41), k=dice.randrange(1, 16))) for g in groups]
    comments = spark.createDataFrame(rows, "year int, subreddit string, tokens array<string>")
    want = set()
    for group in set(groups):
        counts = Counter(pair for _, g, tokens in rows if g == group for pair in combinations(sorted(set(tokens)), 2))
        best = sorted(counts.items(), key=lambda found: (-found[1], found[0]))[:10]
        want |= {(2014, group, *pair, n, rank) for rank, (pair, n) in enumerate(best, 1)}
    for more in ({}, {"part_comments": 7}, {"part_comments": 7, "seed_words": 3}):
        found = analytics.word_cooccurrence_top(comments, **more)
        assert {tuple(r) for r in found.collect()} == want


def test_only_the_smallest_pairs_are_made_for_a_limit(spark):
    words = [f"word{i:02d}" for i in range(30)]
    for size, limit in ((30, 10), (5, 7), (3, 10), (1, 10), (4, 0)):
        sets = spark.createDataFrame([(1, words[:size])], "k int, s array<string>")
        made = sorted((r.word_a, r.word_b) for r in analytics._pairs(sets, ["k"], "s", limit).collect())
        assert made == list(combinations(words[:size], 2))[:limit]

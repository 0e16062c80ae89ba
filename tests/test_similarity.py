"""Similar communities are found without pairing all that share a word."""

import random
from collections import Counter
from itertools import combinations
from math import sqrt

import pytest

from wordstats.operators import similarity


def test_only_pairs_that_can_be_similar_have_their_words_compared(spark):
    dice = random.Random(5)
    words = [f"word{i}" for i in range(60)]
    # Made-up communities in twelve circles: all use the common word, and a circle has favourites of its own.
    counts = {
        (2014 + i % 2, f"s{i}"): Counter(["common"] * 3 + dice.choices(words[i % 12 * 5 :][:5], k=12) + dice.choices(words, k=4))
        for i in range(48)
    }
    rows = [(f"c{year}{name}", year, name, 1.0, list(n.elements())) for (year, name), n in counts.items()]
    comments = spark.createDataFrame(rows, "comment_id string, year int, subreddit string, score double, tokens array<string>")

    def cosine(a, b):
        return sum(n * b[w] for w, n in a.items()) / sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))

    every = {
        (year, *sorted((a, b))): cosine(counts[year, a], counts[year, b])
        for (year, a), (other, b) in combinations(counts, 2) if year == other
    }
    similar = {pair: c for pair, c in every.items() if c >= 0.5}
    assert 0 < len(similar) < len(every) / 2
    found = {tuple(r)[:3]: r.cosine for r in similarity.subreddit_similarity(comments).collect()}
    assert found == pytest.approx(similar)

    vectors = similarity.unit_vectors(comments)
    exact = [tuple(r) for r in similarity.candidate_pairs(vectors, 0.5, block=5).collect()]
    assert sorted(exact) == sorted(similar)
    folded = [tuple(r) for r in similarity.candidate_pairs(vectors, 0.5, own=8, shared=16, block=5).collect()]
    assert len(folded) == len(set(folded)) < len(every) and set(folded) >= set(similar)

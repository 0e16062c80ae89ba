import os

import numpy as np
import pytest
from wordstats.models import word_vectors


def test_neighbours_are_summed_exactly_within_comments(spark):
    rng = np.random.default_rng(6)
    # Made-up comments, one longer than what is summed at a time; "rare" is no known word.
    comments = [[f"w{i}" for i in rng.integers(0, 9, n)] for n in (3000, 0, 1, 2, 7, 40)] + [["w1", "rare", "w2"]]
    table = spark.createDataFrame([(c,) for c in comments], "tokens array<string>").repartition(3)
    vectors, expected = rng.normal(size=(9, 4)), np.zeros((9, 4))
    for known in ([int(w[1:]) for w in c if w != "rare"] for c in comments):
        for i, word in enumerate(known):
            for j in range(max(0, i - 5), min(len(known), i + 6)):
                expected[word] += (i != j) * (1 - (abs(i - j) - 1) / 5) * vectors[known[j]]
    numbered = word_vectors.number_words(table, [f"w{i}" for i in range(9)])
    for tasks in (1, 3):
        assert np.allclose(word_vectors.sum_neighbours(numbered, vectors, tasks), expected, atol=1e-2)


@pytest.mark.parametrize("n", [6, 300])
def test_main_directions_are_found_with_few_sums(monkeypatch, n):
    rng = np.random.default_rng(7)
    # A made-up table of how often words stand near each other: 30 subjects of different strength.
    subjects = rng.random((n, 30)) ** 4
    table = subjects * np.arange(1, 31) ** 2 @ subjects.T
    summed = []

    def sum_neighbours(numbered, vectors, tasks):
        summed.append(vectors.shape[1])
        return table @ vectors

    monkeypatch.setattr(word_vectors, "sum_neighbours", sum_neighbours)
    found = word_vectors.main_directions(None, n, 50, 1, 42)
    met = table.sum(axis=1)
    scale = 1 / np.sqrt(met + met.mean())
    exact = (table - np.outer(met, met) / met.sum()) * scale / met[:, None] * np.sqrt(met.mean())
    assert found.shape == (n, 50) and np.allclose(found @ found.T, exact @ exact.T, atol=1e-6 * np.abs(exact @ exact.T).max())
    # Every vector summed takes a walk over all comments' places.
    assert sum(summed) <= 2 * 50 + 1

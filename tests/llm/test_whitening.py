"""Whitening against NumPy's own eigenvalues, and the spectral splits by themselves."""

import numpy as np
import pytest

from wordstats.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenvectors_of_hard_spectra(size):
    dice = np.random.default_rng(size)
    basis, _ = np.linalg.qr(dice.standard_normal((size, size)))
    spectra = [np.zeros(size), np.ones(size), np.repeat(dice.random(size), 2)[:size], 10.0 ** -np.arange(size).clip(0, 14), np.r_[[1e6], np.zeros(size - 1)]]
    for spectrum in spectra:
        a = basis * spectrum @ basis.T
        a = (a + a.T) / 2
        values, vectors = whitening.eigenvectors(a)
        scale = max(np.abs(spectrum).max(), 1e-300)
        assert np.abs(values - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * scale
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
        assert np.abs(a @ vectors - vectors * values).max() <= 1e-13 * scale


def made_up_vectors():
    dice = np.random.default_rng(7)
    x = dice.standard_normal((400, 6)) * [3, 2, 1, 0.5, 0.25, 0] + [0, 5, 0, 0, 100, 7]
    x[:, 1] += x[:, 0]
    return [list(map(float, v)) for v in x]


def test_whitened_values_equal_a_direct_solution(spark):
    good = made_up_vectors()
    odd = [None, [], [1.0] * 5, [1.0] * 9, [None, *[1.0] * 5], [float("nan"), *[1.0] * 5], [float("inf"), *[1.0] * 5]]
    rows = [(i, v, 0) for i, v in enumerate([*good, *odd, good[0]])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")
    found = whitening.whiten(vectors, components=6).collect()
    assert {r.vec_id for r in found} == {*range(400), 407} and len(found) == 401 * 6

    x = np.floor(64 * np.array([*good, good[0]])).astype(int) + 1_000_000
    values, basis = np.linalg.eigh(np.cov(x.T, bias=True))
    values, basis = values[::-1], basis[:, ::-1]
    got = {(r.vec_id, r.component): r for r in found}
    away = x * len(x) - x.sum(axis=0)
    for k in range(5):
        mine = np.array([got[i, k + 1].whitened for i in range(400)])
        theirs = ((x - x.mean(axis=0)) @ basis[:, k] / np.sqrt(values[k]))[:400]
        assert np.abs(np.abs(mine) - np.abs(theirs)).max() < 1e-8 and abs(abs(mine @ theirs) - mine @ mine) < 1e-6
        assert got[0, k + 1].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    assert all(got[i, 1].deviation == int((away[i] ** 2).sum()) for i in range(400))
    assert got[0, 6].whitened is None  # the last dimension never changes
    assert got[0, 1].n == 401 and got[0, 1].identity_error < 1e-9
    assert got[407, 2].whitened == got[0, 2].whitened


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(1, None)], [(1, [None, None])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
    alone = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in alone] == [(1, 0, None)] * 2


def test_deviation_beyond_64_bits_is_null():
    x = np.array([[1_000_000, 1_000_000], [1_000_001, 1_000_000]])
    assert whitening.exact_deviation(x, 2, x.sum(axis=0)) == [1, 1]
    n = 2**33
    sums = np.array([1_000_000 * n, 1_000_000 * n])
    assert whitening.exact_deviation(x, n, sums) == [0, None]

"""Sketch-based answers stay within their stated error bounds of the exact answers."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wordstats import jobs
from wordstats.operators import approx


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def normalized(request, spark, data_dir):
    tables = os.path.join(data_dir, request.param)
    if not os.path.exists(os.path.join(tables, "raw_comments.parquet")):
        pytest.skip(f"no tables in {tables}")
    return jobs.normalized(spark, tables).cache()


def test_vocabulary_size_within_five_percent_and_exact_when_small(normalized):
    exact = {
        (r.year, r.subreddit): r.d
        for r in normalized.select("year", "subreddit", F.explode("tokens").alias("w"))
        .groupBy("year", "subreddit").agg(F.countDistinct("w").alias("d")).collect()
    }
    got = approx.approx_vocabulary_size(normalized).collect()
    assert len(got) == len(exact)
    for r in got:
        d = exact[(r.year, r.subreddit)]
        if d <= 100:
            assert r.est_distinct_words == d
        assert abs(r.est_distinct_words - d) <= 0.05 * d


def test_score_quantiles_are_scores_near_the_right_rank(normalized):
    scores = defaultdict(list)
    for r in normalized.where(~F.isnan("score")).select("year", "subreddit", "score").collect():
        scores[(r.year, r.subreddit)].append(r.score)
    got = approx.approx_score_quantiles(normalized).collect()
    assert len(got) == len(scores)
    for r in got:
        values = sorted(scores[(r.year, r.subreddit)])
        n = len(values)
        assert r.n == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (value, values)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approximate_top_words_meet_the_count_bounds(normalized):
    counts = defaultdict(dict)
    words = normalized.select("year", "subreddit", F.explode("tokens").alias("w"))
    for r in words.groupBy("year", "subreddit", "w").count().collect():
        counts[(r.year, r.subreddit)][r.w] = r["count"]
    returned = defaultdict(list)
    for r in approx.approx_top_words_per_group(normalized, top_n=10).collect():
        returned[(r.year, r.subreddit)].append(r)
    for group, c in counts.items():
        total = sum(c.values())
        ordered = sorted(c.values(), reverse=True)
        c10 = ordered[9] if len(ordered) >= 10 else 0
        rows = returned[group]
        assert len(rows) <= 10
        if len(c) <= 10:
            assert {r.word for r in rows} == set(c)
        for r in rows:
            assert c[r.word] >= c10 - 0.002 * total
            assert abs(r.est_occurrences - c[r.word]) <= 0.001 * total
        must = {w for w, n in c.items() if n > c10 + 0.002 * total}
        assert must <= {r.word for r in rows}
        ranks = sorted(rows, key=lambda r: (-r.est_occurrences, r.word))
        assert [r.rank for r in ranks] == list(range(1, len(rows) + 1))

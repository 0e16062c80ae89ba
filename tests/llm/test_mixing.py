"""Mixing: budgets against a plain recursive split, and what the mixture reads."""

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from wordstats.llm import mixing

WEIGHTS = {"domain": {"a": 0.7, "b": 0.3}, "lang": {"x": 0.5, "y": 0.5}}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = []
    for i in range(3000):
        leaf = rng.choice([("a", "x", "s1")] * 6 + [("a", "x", "s2"), ("a", "y", "s1"), ("b", "x", None), ("b", "y", "s3")])
        made.append((i, " ".join(["w"] * rng.randrange(0, 60)), *leaf, "clash"))
    return [*made, (5000, None, "b", "y", "s3", None), (5001, "", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string, epoch string")


def split(budget, children, depth=0):
    """Budgets of the leaves under ``children`` (path to tokens), shortages shared among siblings first."""
    if depth == 3:
        return {(): budget}
    families = defaultdict(dict)
    for path, capacity in children.items():
        families[path[0]][path[1:]] = capacity
    level = ("domain", "lang", "source")[depth]
    weight = {name: WEIGHTS.get(level, {}).get(name, mixing.DEFAULT_WEIGHT) for name in families}
    capacity = {name: sum(f.values()) for name, f in families.items()}
    given, waiting = {}, set(families)
    while waiting:
        left = budget - sum(given.values())
        share = {n: left * weight[n] / sum(weight[m] for m in waiting) for n in waiting}
        short = {n for n in waiting if capacity[n] <= share[n]}
        given |= {n: capacity[n] if n in short else share[n] for n in (short or waiting)}
        waiting = waiting - short if short else set()
    return {(n, *path): b for n, family in families.items() for path, b in split(given[n], family, depth + 1).items()}


@pytest.mark.parametrize(("budget_share", "max_epochs"), [(1.0, 2), (0.5, 1), (1.7, 3), (1.0, 1)])
def test_mixture_follows_budgets(docs, rows, budget_share, max_epochs):
    tokens = defaultdict(int)
    for _, text, *path, _ in rows:
        tokens[tuple(p or "" for p in path)] += len((text or "").split())
    tokens = {p: n for p, n in tokens.items() if n}
    want = split(min(budget_share, max_epochs) * sum(tokens.values()), {p: n * max_epochs for p, n in tokens.items()})
    got, times = defaultdict(int), defaultdict(list)
    for r in mixing.mix_sources(docs, weights=WEIGHTS, budget_share=budget_share, max_epochs=max_epochs).collect():
        got[(r.domain or "", r.lang or "", r.source or "")] += len(r.text.split()) if r.text else 0
        times[r.doc_id].append(r.epoch)
    assert all(abs(got[p] - want[p]) <= 30 for p in want), (dict(got), want)
    assert all(sorted(e) == list(range(1, len(e) + 1)) and len(e) <= max_epochs for e in times.values())


def test_same_seed_same_documents_whatever_the_partitions(docs):
    ids = lambda d, seed: sorted(r.doc_id for r in mixing.mix_sources(d, weights=WEIGHTS, budget_share=0.5, max_epochs=1, seed=seed).collect())
    assert ids(docs, 1) == ids(docs.repartition(7), 1) != ids(docs, 2)


def test_empty_table(docs):
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_leaves_no_document_out(spark):
    made = [(i, "w " * (2000 if i < 10 else 1000), "en" if i % 50 else "de", "web") for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    times = Counter(r.doc_id for r in corpus_pipeline.mix_to_weights(spark, docs, "").select("doc_id").collect())
    assert set(times) == set(range(400)) and max(times.values()) == 2 and times[50] == 2

"""Phrase mining against counts made by brute force."""

import random
import re
from collections import Counter, defaultdict

from wordstats.llm import phrases


def brute_force(rows, min_count, top_n):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = tuple(re.findall("[^\x20\x09]+", piece))
            counts[lang or "und"].update(words[i : i + n] for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * f[p[i : i + n]]
        }
        rows = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top_n], 1):
            yield lang, rank, p.decode(), -a, left, right, n, -score


def made_up_rows():
    dice = random.Random(3)
    words = ["New", "york", "city", "é", "strong\ttea", "tea", "the", "of", "𝒳x", " ", "a|b"]
    texts = [" ".join(dice.choices(words, range(1, 12), k=dice.randrange(60))) for _ in range(300)]
    texts = [re.sub(" tea", dice.choice([", tea", "\n tea", " tea", "  tea"]), t) for t in texts]
    copied = "in the new york city hall " * 30
    rows = [(t, dice.choice(["en", "en", "fr", None])) for t in texts] + [(copied, "en")] * 40
    return rows + [(None, "en"), ("", None), ("the " * 5000, "fr"), (" \t ", "de")]


def test_phrases_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, lang, 1, 2) for t, lang in rows], "text string, lang string, n int, phrase int")
    for min_count, top_n in ((5, 1500), (30, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(docs, min_count, top_n).collect()))
        assert got == sorted(brute_force(rows, min_count, top_n))
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_chunks_cut_equal_passages_alike_and_own_every_word_once():
    dice = random.Random(5)
    words = [str(dice.randrange(50)).encode() for _ in range(2000)]
    cut = list(phrases.cut_chunks(words))
    owned = [w for chunk, continues in cut for w in (chunk.split()[: -phrases.OVERLAP] if continues else chunk.split())]
    assert owned == words and len(cut) > 50
    shifted = {c for c, _ in phrases.cut_chunks([b"x", *words])}
    assert len({c for c, _ in cut} - shifted) <= 1


def test_scores_stay_exact_beyond_64_bits(spark):
    huge = 6 * 10**18
    rows = [("en", "a b", 2, huge), ("en", "a", 1, huge + 1), ("en", "b", 1, huge + 3)]
    counted = spark.createDataFrame(rows, "lang string, phrase string, size int, a long")
    assert phrases.weakest_cuts(counted).first().score == 2_000_000 * huge // (2 * huge + 4)

"""Operators over documents against plain restatements, on small rows built here."""

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from wordstats.llm import line_dedup, packing, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string"
VOCABULARY = "river stone garden window letter market winter silver harbour meadow candle forest".split()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: null, empty, white space, tiny, very long, exact and near copies, shared lines."""
    rng = random.Random(7)
    line = lambda n: " ".join(rng.choice(VOCABULARY) + str(rng.randrange(40)) for _ in range(n))
    common = "A line that many of these documents share"
    long = "\n".join(line(12) for _ in range(900))
    near = line(400)
    made = {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "one two three", 6: long, 7: long, 8: near, 9: near + " end",
        10: f"{common}\nfirst\n  {common.upper()}  ", 11: f"{common}\r\nsecond", 12: f"x\n{common}\nshort\nx",
        13: "Ünï çode ẞharp\nÜNÏ ÇODE ẞharp", 14: "# one | two & three\n" * 9, 15: "<|endoftext|> marker in a text",
        16: None, 17: "one",
    }
    return made | {i: line(rng.randrange(1, 300)) for i in range(20, 120)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 0, None, None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def simple_fingerprint(text):
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, texts):
    marks = {i: simple_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == marks
    assert {i: r.component_id for i, r in got.items()} == components(marks, links)
    kept = {r.doc_id for r in simhash.keep_one_each(docs).collect()}
    assert kept == set(components(marks, links).values())


def test_simhash_splits_large_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    monkeypatch.setattr(simhash, "PAIR_BLOCK", 50)
    rng = random.Random(3)
    marks = sorted({(0xABCDEF << 20) ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(64)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)})
    signed = [m - 2**64 if m >= 2**63 else m for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long")).collect()
    want = components(signed, [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 4])
    assert components(signed, [tuple(r) for r in links]) == want


def test_line_dedup_keeps_lines_of_smallest_document(docs, texts):
    def key(line):
        return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.dedupe_lines(docs).collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_of_a_very_long_text(spark):
    lines = [f"line number {i}" for i in range(60_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines[::2])), (2, "\n".join(lines))], "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.dedupe_lines(docs).collect()}
    assert got == {1: (30_000, 0, "\n".join(lines[::2])), 2: (60_000, 30_000, "\n".join(lines[1::2]))}


def test_quality_measures(docs, texts, spark):
    trusted = spark.createDataFrame([(i,) for i in range(20, 70)], "doc_id long")
    got = {r.doc_id: r for r in quality.judge_documents(docs, trusted).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\x0b\f\r")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert (r.score is None) == (not words) and not (r.base_failed and r.kept)


def test_quality_prefers_texts_like_the_trusted(spark):
    rng = random.Random(1)
    good = [(i, " ".join(rng.choice(VOCABULARY) for _ in range(60))) for i in range(200)]
    junk = [(i, " ".join("".join(rng.choices("qxzvkj", k=5)) for _ in range(60))) for i in range(200, 400)]
    trusted = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    judged = quality.judge_documents(spark.createDataFrame(good + junk, "doc_id long, text string"), trusted).collect()
    held_out = [r for r in judged if r.doc_id >= 100]
    assert sum(r.kept == (r.doc_id < 200) for r in held_out) / len(held_out) > 0.95


def test_quality_on_labels_that_it_was_not_fitted_with(spark, data_dir):
    tables = data_dir + "/sf0.1"
    labels = spark.read.parquet(tables + "/labels.parquet").where("quality is not null")
    fitted = quality.trusted_documents(labels.where("xxhash64(doc_id) % 2 = 0"))
    judged = quality.judge_documents(spark.read.parquet(tables + "/documents.parquet"), fitted)
    rows = judged.join(labels.where("xxhash64(doc_id) % 2 <> 0"), "doc_id").where("not base_failed or quality = 0").collect()
    good, bad = ([r.kept for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.3 * len(bad)


def test_packing_is_an_exact_round_trip(docs, texts):
    import os

    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, block_windows=8).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = b"".join(x.to_bytes(4, "little") for x in [*reference.encode(text or "", add_special_tokens=False).ids, 1])
        assert b"".join(p[2] for p in sorted(pieces[i])) == ids
        assert all(len(p[2]) == 4 * p[1] and p[3] * 4 == len(ids) for p in pieces[i])
    for spans in windows.values():
        spans.sort()
        assert [o for o, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= packing.CAPACITY


@pytest.mark.parametrize("text", [" " * 1_100_000, "a\n" + "\n" * 1_100_000 + "b  c", "x" + "\t " * 600_000 + " <|endoftext|> y"])
def test_long_white_space_has_the_same_tokens(text):
    from tokenizers import Tokenizer

    ranks = packing.default_ranks_path()
    reference = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    assert packing.load_encoder(ranks)(text) == reference.encode(text, add_special_tokens=False).ids


def test_packed_windows_are_full_and_most_items_whole():
    rng = random.Random(5)
    sizes = [min(2047, int(rng.lognormvariate(6.4, 0.9)) + 1) for _ in range(700)]
    windows = packing.pack_sizes(sizes, 2048, [i % 7 == 0 for i in range(700)])
    parts = defaultdict(list)
    for window in windows:
        assert 0 < sum(length for _, _, length in window) <= 2048
        for item, start, length in window:
            parts[item].append((start, length))
    for item, size in enumerate(sizes):
        assert [start for start, _ in sorted(parts[item])] == [0, *(s + n for s, n in sorted(parts[item])[:-1])]
        assert sum(n for _, n in parts[item]) == size
    assert sum(len(p) > 1 for item, p in parts.items() if item % 7) <= 60
    assert len(windows) * 2048 <= 1.01 * sum(sizes)
    assert len(packing.pack_sizes([2047] * 5, 2048, [False] * 5)) == 5 and packing.pack_sizes([], 2048, []) == []


def test_empty_tables(empty, spark):
    trusted = spark.createDataFrame([], "doc_id long")
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_each(empty).count() == 0
    assert line_dedup.dedupe_lines(empty).count() == 0
    assert quality.judge_documents(empty, trusted).count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_repeated_rows_keep_their_rows(spark):
    text = "the same line in every one of these copies"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted(r.n_dropped for r in line_dedup.dedupe_lines(docs).collect()) == [0, 0, 1]
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [1, 1, 1]
    assert packing.pack_documents(docs).count() == 3

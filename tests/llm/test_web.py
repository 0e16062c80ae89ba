"""URL rules, legacy archives and embeddings against plain restatements, on rows built here."""

import gzip
import random
import tempfile

import numpy as np
import pytest

from wordstats.llm import archives, embedding_dedup, url_filter


def simple_verdict(url):
    rest = (url or "").partition("://")[2] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = rest[:end].lower(), rest[end:]
    path = tail[: min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [
        r for r in url_filter.RULES
        if (host == (h := r.partition("/")[0]) or host.endswith("." + h)) and path.startswith("/" + r.partition("/")[2])
    ]
    rule = max(fits, key=len, default=None)
    return host, path, rule, url_filter.RULES.get(rule, "allow")


def test_url_rules(spark):
    rng = random.Random(2)
    hosts = ["com", "Example.com", "www.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "b.org", "", ".com", "com."]
    tails = ["", "/", "/en/", "/en", "/en/5?x=1", "/es/#a", "/fr/1", "?q=/en/", "#/es/", "/EN/"]
    urls = [f"{rng.choice(['http', 'HTTPS', ''])}://{h}{t}" for h in hosts for t in tails] + [None, "", "example.com/en/", "a://b://net/es/", "x:// .net/es/\n"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert got == {i: simple_verdict(u) for i, u in enumerate(urls)}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_cascade_is_exact_for_known_keys(spark):
    keys = spark.range(20_000).selectExpr("concat('key', id) key", "id % 37 = 0 listed")
    levels = url_filter.build_cascade(keys)
    answers = keys.withColumn("found", url_filter.in_cascade(keys["key"], levels))
    assert len(levels) > 1 and answers.where("found <> listed").count() == 0


def arc(version, records):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    more = b"" if version == 1 else b"200 - - 0 f.arc "
    about = f"{version} 0 Org\n{fields}\n".encode()
    out = b"filedesc://f.arc 0.0.0.0 20010101000000 text/plain " + more + b"%d\n" % len(about) + about + b"\n"
    for url, block in records:
        out += url + b" 192.0.2.1 20010203040506 text/html " + more + b"%d\n" % len(block) + block + b"\n"
    return bytearray(out)


def http(payload):
    return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload


def test_archives_round_trip(spark):
    odd = b"caf\xe9 \x00\r\n\r\nWARC/1.1\r\n\r\n\nfiledesc://"
    files = [
        (3, arc(1, [(b"http://a/1", http(b"same")), (b"http://a/2", http(odd)), (b"dns:a", b"192.0.2.1")])),
        (1, arc(2, [(b"http://b/1", http(b"same")), (b"http://b/2", http(b"")), (b"http://b/3", http(b""))])),
        (2, arc(2, [])), (4, None), (5, bytearray()),
    ]
    table = spark.createDataFrame(files, "archive_id long, content binary")
    for smallest, revisits in ((0, 2), (1, 1), (100, 0)):
        path = tempfile.mkdtemp(prefix="warc-") + "/out"
        archives.convert_archives(table, path, smallest)
        got = {r.url: r for r in archives.read_warcs(spark, path).collect()}
        assert len(got) == 6 and sum(r.record_type == "revisit" for r in got.values()) == revisits
        assert bytes(got["http://a/2"].payload) == odd and got["dns:a"].record_type == "resource"
        assert got["http://a/1"].payload_bytes == 4 and got["http://a/1"].digest == archives.payload_digest(b"same")
        assert got["http://a/1"].refers_to == (got["http://b/1"].record_id if smallest <= 4 else None)


def test_gzipped_spaced_and_damaged_archives():
    whole = bytes(arc(2, [(b"http://a/1", http(b"one" * 900)), (b"http://a/with a space", http(b"two")), (b"http://a/3", http(b"three"))]))
    urls = lambda content: [header["url"] for _, header, _ in archives.arc_records(content)]
    every = ["http://a/1", "http://a/with a space", "http://a/3"]
    assert urls(whole) == urls(gzip.compress(whole)) == every
    members = b"".join(gzip.compress(whole[i : i + 1000]) for i in range(0, len(whole), 1000))
    assert urls(members) == every
    assert urls(whole[:-10]) == every[:2] and urls(members[:-40]) == every[: len(urls(members[:-40]))] != every
    assert urls(whole.replace(b"a space 192.0.2.1 2001", b"a space 192.0.2.1 damage")) == [every[0], every[2]]
    assert urls(b"no archive at all") == urls(b"\x1f\x8bnothing") == urls(b"filedesc:") == []


def test_embedding_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 120)
    monkeypatch.setattr(embedding_dedup, "LEAF_POINTS", 6)
    monkeypatch.setattr(embedding_dedup, "SLAB_ROWS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[rng.integers(60)] + rng.normal(size=16) * rng.choice([0.0, 0.02, 0.2, 0.4])).tolist() for _ in range(500)]
    vectors += [vectors[0]] * 40 + [(np.array(vectors[1]) * 3).tolist(), None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1.0, 2.0], [2.0, 4.0]]
    labels = [int(rng.integers(3)) if i < 500 else 1 for i in range(len(vectors))]
    labels[0], labels[3] = 1, None
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))], "vec_id long, embedding array<double>, label int")
    usable = [i for i, v in enumerate(vectors) if labels[i] is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i in range(len(vectors))}
    for i in usable:
        for j in usable:
            if i != j and labels[i] == labels[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i]), np.array(vectors[j])
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                    links[i].add(j)
    root = {}
    for i in links:
        if i not in root:
            waiting = [i]
            while waiting:
                k = waiting.pop()
                if k not in root:
                    root[k] = i
                    waiting += links[k]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_vectors(table).collect()}
    assert got == {i: (len(links[i]), root[i], root[i] == i) for i in links}
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0


def test_clustered_vectors_are_compared_with_no_more_cells_when_there_are_more(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", 50)
    monkeypatch.setattr(embedding_dedup, "SAMPLED", 8)
    rng = np.random.default_rng(7)
    compared = {}
    for clusters in (8, 40):
        centres = rng.normal(size=(clusters, 32))
        rows = [(i, (centres[i % clusters] + rng.normal(size=32) * 0.1).tolist(), 1, 32) for i in range(clusters * 50)]
        table = spark.createDataFrame(rows, "first_id long, vector array<double>, label int, n int")
        compared[clusters] = embedding_dedup.place_in_cells(table, 0.93).selectExpr("avg(size(others))").first()[0]
    assert compared[40] < 1.5 * compared[8] < 12


def test_repeated_embedding_rows_are_one_vector(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], 0), (3, [0.0, 1.0], 0)]
    got = embedding_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]

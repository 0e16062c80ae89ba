"""The whole pipeline over a small made-up corpus."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from wordstats.llm import packing


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up texts with extra columns whose names the stages use for their own results."""
    dice = random.Random(9)
    words = ["".join(dice.choices("abcdefghij", k=dice.randrange(3, 9))) for _ in range(3000)]
    texts = [" ".join(dice.choices(words, k=dice.randrange(30, 400))) for _ in range(300)]
    texts += [texts[0], "too short", None, "", "same words " * 300]
    rows = [(i, t, dice.choice(["en", "de"]), dice.choice(["web", "books"]), len(t or ""), 7.5, "mine", -1) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, score double, n_lines string, epoch int"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_no_text_is_twice_in_a_sequence_and_none_is_lost(spark, corpus):
    folder, texts = corpus
    readings, sequences = defaultdict(list), defaultdict(set)
    for r in corpus_pipeline.run(spark, folder).collect():
        readings[r.doc_id, r.epoch].append((r.start, r.ids))
        sequences[r.sequence_id].add(r.epoch)
    kept = dict(enumerate(texts[:300])) | {300: ""}  # the copy loses its only line to the first
    assert {doc for doc, epoch in readings if epoch == 1} == set(kept)
    assert any(epoch == 2 for _, epoch in readings)
    assert all(len(epochs) == 1 for epochs in sequences.values())
    encode = packing.load_encoder(packing.default_ranks_path())
    for (doc, _), pieces in readings.items():
        assert b"".join(ids for _, ids in sorted(pieces)) == b"".join(x.to_bytes(4, "little") for x in [*encode(kept[doc]), 1])


def test_stages_keep_the_columns_of_the_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus[0])
        assert kept.schema.simpleString() == docs.schema.simpleString()
        assert {(r.score, r.n_lines, r.epoch) for r in kept.collect()} == {(7.5, "mine", -1)}

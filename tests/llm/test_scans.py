"""License notices and personal data. All notices, addresses and numbers are made up for the tests."""

import re

import pytest

from wordstats.llm import disclosure, licenses

TEXTS = {
    1: "Code here.\nReleased under the MIT License.",
    2: "This work is licensed under the GNU General Public License, version 3.",
    3: "Licensed under the Apache License, Version 2.0. And the apache\nLICENSE again",
    4: "Licensed under CC BY-NC 4.0.", 5: None, 6: "", 7: "the general public has a license", 8: "MIT-license mit ünlicense",
}


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in TEXTS.items()], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    for i, text in TEXTS.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [k for k in range(len(words)) for p in licenses.PHRASES if words[k : k + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].n_phrases) == (len(words), len(places))
        assert (got[i].first_word, got[i].last_word) == ((min(places), max(places)) if places else (None, None))
        assert 0 <= got[i].score <= 1
    assert got[1].labels == ["mit", "mit-notice"] and got[2].labels == ["gpl", "gpl-notice"]
    assert got[3].labels == ["apache", "apache-2.0"] and got[4].labels == ["cc-by"] and got[7].labels == []
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


NOTICES = {
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution. 3. Neither the name of the Made Up University nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    "bsd-notice": "Licensed under the 3-Clause BSD License.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-notice": "It is licensed under the Mozilla Public License, version 2.0.",
    "cc-attribution": "Text licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


@pytest.mark.parametrize("label", NOTICES)
def test_each_notice_is_found_whole_and_not_with_other_wording(label):
    words, _, spans = licenses.scan_text(f"Hello. {NOTICES[label]}", {}, licenses.TEMPLATES)
    assert [s[0] for s in spans] == [label]
    assert spans[0][2] >= words - 2 and spans[0][1] <= 3
    changed = re.sub("(?i) (license|terms|commons|binary) ?", " thing ", NOTICES[label] + " ")
    changed = changed.replace("License.", "thing.").replace("License,", "thing,")
    assert licenses.scan_text(changed, {}, licenses.TEMPLATES)[2] == []


def test_mandatory_wording_must_match():
    notice = licenses.Automaton("start [[maybe [[very]] this]] middle {{2}} end")
    accepted = ["start middle end", "start maybe this middle x end", "start maybe very this middle x y end"]
    refused = ["start very middle end", "start middle x y z end", "start maybe middle end", "middle end"]
    assert all(notice.match(t.split(), 0) == len(t.split()) for t in accepted)
    assert not any(notice.match(t.split(), 0) for t in refused)


MADE_UP = [
    "write to jo.do@mail.example.com, or a@b or x@y.z@w.example now", "@.. a@@b.example c@-.-", "10.0.0.1 and 256.1.1.1 and 1.2.3.4.5.6.7.8.9",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 0" + "0" * 12, "call +1 (499) 555-6503 or +12 3", "+" * 5 + "1234567890123456789", "é@ü.example 9@9.9", "",
]


@pytest.mark.parametrize("text", MADE_UP)
def test_entities_equal_plain_patterns(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    want = [(m.start(), m.end(), k) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    assert disclosure.find_entities(text) == sorted(want, key=lambda x: (x[0], list(rules).index(x[2])))


def test_very_long_texts_take_time_in_proportion():
    assert disclosure.find_entities("1" * 1_000_000 + " 10.0.0.1") == [(1_000_001, 1_000_009, "ip")]
    assert len(disclosure.find_mentions("jo@mail.example " * 5000)) == 5000


def test_terms_that_reveal_an_entity(spark):
    filler = ["some common words stand here", "other common words stand there", "words common to all of them"]
    texts = [f"{filler[i % 3]} {i} gardener Quillfeather jo.do@mail.example.com {filler[i % 2]}" for i in range(6)]
    texts += [f"{filler[i % 3]} gardener {i} {filler[i % 2]}" for i in range(200)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    got = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.kind, s.action) for s in r.spans] for r in found.collect()}
    assert all(got[i] == [("Quillfeather", "term", "remove"), ("jo.do@mail.example.com", "email", "remove")] for i in range(6))
    assert len(got) == len(texts) and not any(got[i] for i in range(6, len(texts)))
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs, found).collect()}
    assert "Quill" not in clean[0] and "[email]" in clean[0] and clean[50] == texts[50] and clean[206] is None
    assert disclosure.find_disclosures(docs.limit(0)).count() == 0


def test_terms_of_an_entity_in_a_single_document(spark):
    copied = "ask the baker Thistlewood at 10.0.0.7 for common words"
    texts = ["common words of the gardener Quillfeather jo.do@mail.example.com and words", copied, copied, copied]
    texts += [f"ask the baker and the gardener at {i} for common words and of all" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(texts[r.doc_id][s.start : s.end], s.action) for s in r.spans] for r in disclosure.find_disclosures(docs).collect()}
    assert got[0] == [("Quillfeather", "generalise"), ("jo.do@mail.example.com", "remove")]
    assert all(got[i] == [("Thistlewood", "generalise"), ("10.0.0.7", "remove")] for i in (1, 2, 3))
    assert not any(got[i] for i in range(4, len(texts)))


def test_terms_far_from_their_entity(spark):
    between = "common words of all " * 200
    texts = [f"Quillfeather {between} jo.do@mail.example.com {between} quillfeather, x", "Thistlewood"]
    texts += [f"{i} common words of all and x" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found.collect()}
    assert got[0] == ["Quillfeather", "jo.do@mail.example.com", "quillfeather"] and not any(got[i] for i in range(1, len(texts)))
    assert "uillfeather" not in disclosure.sanitise(docs, found).where("doc_id = 0").first().text


def test_credentials_are_taken_out_and_rare_words_named(spark):
    # Made-up credentials.
    token, key = "0a1b2c3d4e" * 4, "AKIA" + "EXAMPLE1" * 2
    texts = [f'set token = "{token}" for Quillfeather', f"the key {key} and {token}", "token = short or token of 12 words", None]
    texts += [f"{i} set the key for token and of words or short" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = disclosure.find_disclosures(docs)
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "secret"] for r in found.collect()}
    assert got[0] == [token] and got[1] == [key, token] and not any(got[i] for i in range(2, len(texts)))
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs, found).collect()}
    assert clean[0] == 'set token = "[secret]" for [name]' and clean[1] == "the key [secret] and [secret]"

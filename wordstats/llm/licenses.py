"""License notices in texts, by templates with optional and replaceable wording.

A template is compiled into an automaton over words. Mandatory words must
match exactly and in order; an optional region may be left out; a replaceable
region stands for a bounded number of any words. White space, punctuation and
letter case do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame

#: Phrases that always count, with their labels.
PHRASES: Mapping[str, str] = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of well-known notices. ``[[...]]`` is optional; ``{{n}}`` stands for up to n words.
TEMPLATES: Mapping[str, str] = {
    "mit-notice": "[[this {{4}} is]] [[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-notice": "licensed under the [[terms of the]] gnu [[lesser]] [[affero]] general public license [[version {{1}}]]",
    "cc-by": "licensed under [[a]] [[the]] [[creative commons]] [[cc]] [[attribution]] by [[nc]] [[nd]] [[sa]] {{1}} 0",
    "cc-attribution": """licensed under [[a]] [[the]] [[terms of the]] creative commons attribution [[noncommercial]] [[non commercial]]
        [[noderivatives]] [[noderivs]] [[no derivatives]] [[sharealike]] [[share alike]] {{1}} 0""",
    "bsd-notice": """licensed under [[a]] [[the]] [[terms of the]] [[2 clause]] [[3 clause]] [[new]] [[modified]] [[simplified]] bsd
        [[2 clause]] [[3 clause]] license""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met {{1}} redistributions of source code must retain the above copyright notice this list
        of conditions and the following disclaimer {{1}} redistributions in binary form must reproduce the above copyright
        notice this list of conditions and the following disclaimer in the documentation and or other materials provided
        with the distribution [[{{1}} neither the name of {{12}} nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission]]""",
    "mpl-notice": "licensed under [[the]] [[terms of the]] mozilla public license [[version]] [[v]] [[{{1}} 0]]",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies
        [[the software is provided as is and {{12}} disclaims all warranties with regard to this software]]""",
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [[including the next paragraph]] shall be included in all copies or
        substantial portions of the software [[the software is provided as is without warranty of any kind]]""",
}

#: Every byte that cannot be part of a word, as a space; A-Z in lower case. Bytes of other scripts stay.
WORD_BYTES = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


class Automaton:
    """Word automaton of one template, with the longest of its mandatory words as ``anchor``."""

    def __init__(self, template: str):
        self.words: list[dict[str, int]] = [{}]
        self.free: list[int | None] = [None]
        self.skips: list[list[int]] = [[]]
        self.anchor = ""
        opened: list[int] = []
        for token in re.findall(r"\[\[|\]\]|\{\{\d+\}\}|\w+", template):
            here = len(self.words) - 1
            if token == "[[":
                opened.append(here)
            elif token == "]]":
                self.skips[opened.pop()].append(here)
            elif token.startswith("{{"):
                n = int(token[2:-2])
                for k in range(n):
                    self.free[here + k] = self._add()
                    self.skips[here + k].append(here + n)
            else:
                self.words[here][token] = self._add()
                self.anchor = max(self.anchor, "" if opened else token, key=len)
        self.last = len(self.words) - 1
        self.start = self._closed({0})
        self.first_words = {word for state in self.start for word in self.words[state]}

    def _add(self) -> int:
        self.words.append({})
        self.free.append(None)
        self.skips.append([])
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for state in self.skips[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return frozenset(found)

    def match(self, words: list[str], at: int) -> int:
        """End of the longest match that starts at word ``at``, or ``at`` if there is none."""
        states, end = self.start, at
        for i in range(at, len(words)):
            steps = {self.words[s].get(words[i]) for s in states} | {self.free[s] for s in states}
            states = self._closed(steps - {None})
            if not states:
                break
            end = i + 1 if self.last in states else end
        return end


@lru_cache(maxsize=4)
def compiled(templates: tuple[tuple[str, str], ...]) -> tuple[tuple[str, Automaton], ...]:
    return tuple((label, Automaton(template)) for label, template in templates)


def scan_text(text: str | None, phrases: Mapping[str, str], templates: Mapping[str, str]) -> tuple:
    """Word count, phrase places, matched template spans (label, start, end) of a whole text."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    raw = data.split()
    places: list[tuple[int, str]] = []
    spans: list[tuple[str, int, int]] = []
    joined = b" " + b" ".join(raw) + b" "
    near = [p for p in phrases if f" {p} ".encode() in joined]
    automata = [(label, a) for label, a in compiled(tuple(templates.items())) if f" {a.anchor} ".encode() in joined]
    if near or automata:
        words = [w.decode("utf-8", "surrogatepass") for w in raw]
        for phrase in near:
            parts = phrase.split()
            places += [(i, phrases[phrase]) for i, w in enumerate(words) if w == parts[0] and words[i : i + len(parts)] == parts]
        for label, automaton in automata:
            reached = 0
            for i, w in enumerate(words):
                if i >= reached and w in automaton.first_words:
                    end = automaton.match(words, i)
                    if end > i:
                        spans.append((label, i, end))
                        reached = end
    return len(raw), sorted(places), spans


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """License notices of every whole text.

    ``n_words``; ``n_phrases`` places where the words of a phrase stand in a
    row, the first and last of them (``first_word``, ``last_word``, null
    without one) and their ``phrase_labels``; ``notices``, the matched
    templates as label and word span; all ``labels``; and ``score``, the share
    of the text's words that notices and phrases cover.

    A null or empty text has no words, no labels and score 0. Every row of
    ``docs`` gives one row.
    """
    lengths = {label: max(len(p.split()) for p in phrases if phrases[p] == label) for label in phrases.values()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n_words, places, spans = scan_text(text, phrases, templates)
                covered = {k for i, label in places for k in range(i, i + lengths[label])}
                covered.update(k for _, start, end in spans for k in range(start, end))
                base = sorted({label for _, label in places})
                rows.append((
                    n_words, len(places), places[0][0] if places else None, places[-1][0] if places else None, base,
                    [{"label": label, "start": start, "end": end} for label, start, end in spans],
                    sorted({*base, *(label for label, _, _ in spans)}), len(covered) / n_words if n_words else 0.0,
                ))
            out = pd.DataFrame(rows, columns=["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "notices", "labels", "score"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "notices array<struct<label string, start long, end long>>, labels array<string>, score double",
    )

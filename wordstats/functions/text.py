"""Column expressions for cleaning and tokenizing comment text.

Everything here builds a Spark ``Column`` that runs in the JVM: no Python
worker ever sees a row.

The tokenizer keeps, in order and with repeats, every maximal run of ASCII
letters ``a-z`` of at least ``min_length`` characters, after lowercasing the
text and cutting out links (``http`` plus the run of non-whitespace after it),
and drops stop words. :func:`tokenize` extracts the runs in one
regular-expression pass; :func:`tokenizer_stage_columns` spells out the same steps one by one for
auditing, and the two agree on every input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Java's String.trim() removes: U+0000 through U+0020.
# The no-break space U+00A0 is deliberately not among them.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# The six characters the tokenizer treats as whitespace: space, tab,
# line feed, vertical tab, form feed and carriage return.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"

# A link starts at "http" and runs to the next whitespace character.
LINK_PATTERN = "http[^" + WHITESPACE_CLASS + "]+"

# Stop words of the top-words report, in the order the report defines them.
# Most are shorter than five letters and can never survive the length rule,
# but they matter when a caller lowers the minimum token length.
STOP_WORDS = (
    "the", "a", "an", "and", "or", "but", "if", "in", "on", "with", "as", "at", "by", "for", "to", "from", "of",
    "is", "are", "was", "were", "be", "been", "have", "has", "had",
    "i", "you", "he", "she", "it", "we", "they",
    "this", "that", "these", "those",
    "what", "when", "where", "why", "how",
    "can", "will", "just", "like", "does", "did",
    "about", "your", "their", "because",
    "more", "most", "some", "other",
    "really", "still", "also", "well",
    "deleted", "removed", "http", "https",
)

DEFAULT_MIN_LENGTH = 5


def trim_text(col: Column | str) -> Column:
    """Strip leading and trailing U+0000-U+0020, as Java's ``String.trim``."""
    return F.btrim(_col(col), F.lit(TRIM_CHARACTERS))


def lowercase_text(col: Column | str) -> Column:
    """Lowercase with the full Unicode mapping (U+0130 becomes i + U+0307)."""
    return F.lower(_col(col))


def strip_links(col: Column | str) -> Column:
    """Replace each ``http`` and the non-whitespace run after it with a space.

    The pattern is unanchored, so it also cuts inside words:
    ``myhttpserver`` becomes ``my``.
    """
    return F.regexp_replace(_col(col), LINK_PATTERN, " ")


def letters_only(col: Column | str) -> Column:
    """Replace every character other than ``a-z`` and whitespace with a space."""
    return F.regexp_replace(_col(col), "[^a-z" + WHITESPACE_CLASS + "]", " ")


def split_words(col: Column | str) -> Column:
    """Split on whitespace runs, dropping the empty pieces at either end."""
    pieces = F.split(_col(col), "[" + WHITESPACE_CLASS + "]+")
    return F.filter(pieces, lambda piece: piece != "")


def drop_short_words(words: Column | str, min_length: int = DEFAULT_MIN_LENGTH) -> Column:
    """Keep the words of at least ``min_length`` characters."""
    return F.filter(_col(words), lambda word: F.length(word) >= min_length)


def drop_stop_words(words: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Remove stop words, keeping order and repeats (unlike ``array_except``)."""
    stop = sorted(set(stop_words))
    if not stop:
        return _col(words)
    return F.filter(_col(words), lambda word: ~word.isin(stop))


def reachable_stop_words(stop_words: Iterable[str], min_length: int = DEFAULT_MIN_LENGTH) -> list[str]:
    """The stop words that could ever be a token: pure a-z and long enough."""
    return sorted(
        {w for w in stop_words if len(w) >= min_length and w.isascii() and w.isalpha() and w.islower()}
    )


def tokenize(
    col: Column | str,
    min_length: int = DEFAULT_MIN_LENGTH,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Tokens of a text column as ``array<string>``; null text gives null.

    Lowercase, cut links, extract every run of ``min_length`` or more
    letters in one regex pass, then drop stop words. Greedy repetition makes
    each match a maximal run of letters, so the extraction equals splitting
    on everything else and keeping the long pieces; the staged form in
    :func:`tokenizer_stage_columns` gives the same tokens.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    cleaned = strip_links(lowercase_text(col))
    runs = F.regexp_extract_all(cleaned, F.lit("[a-z]{%d,}" % min_length), 0)
    stop = reachable_stop_words(stop_words, min_length)
    if not stop:
        return runs
    return F.filter(runs, lambda word: ~word.isin(stop))


def tokenizer_stage_columns(
    col: Column | str,
    min_length: int = DEFAULT_MIN_LENGTH,
    stop_words: Iterable[str] = STOP_WORDS,
) -> dict[str, Column]:
    """Every intermediate stage of the tokenizer, as named columns.

    Returns ``lowered``, ``no_links``, ``letters_only``, ``words``,
    ``long_words`` and ``tokens``; ``tokens`` equals :func:`tokenize`.
    """
    lowered = lowercase_text(col)
    no_links = strip_links(lowered)
    letters = letters_only(no_links)
    words = split_words(letters)
    long_words = drop_short_words(words, min_length)
    return {
        "lowered": lowered,
        "no_links": no_links,
        "letters_only": letters,
        "words": words,
        "long_words": long_words,
        "tokens": drop_stop_words(long_words, stop_words),
    }


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col

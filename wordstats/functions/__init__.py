"""Column builders: text cleaning, tokenizing and strict number parsing."""

from wordstats.functions.numbers import parse_score, parse_year
from wordstats.functions.text import (
    STOP_WORDS,
    letters_only,
    lowercase_text,
    split_words,
    strip_links,
    tokenize,
    tokenizer_stage_columns,
    trim_text,
)

__all__ = [
    "STOP_WORDS",
    "letters_only",
    "lowercase_text",
    "parse_score",
    "parse_year",
    "split_words",
    "strip_links",
    "tokenize",
    "tokenizer_stage_columns",
    "trim_text",
]

"""Strict parsing of numbers that arrive as text.

Raw dumps carry years and scores as free text. Spark's ``try_cast`` alone is
too lenient for the report's rules (it trims a padded year and accepts
``inf`` or ``nan``), so each parser first checks the text against the exact
grammar it accepts and only then casts. A value outside the grammar becomes
null; nothing here can fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordstats.functions.text import trim_text

# A year is an optional sign and ASCII digits, untrimmed; the 32-bit range
# check is left to try_cast, which returns null on overflow.
YEAR_PATTERN = r"\A[+-]?[0-9]+\z"

# The grammar of Java's Double.parseDouble after trimming: signed NaN or
# Infinity (exact case), a decimal with optional exponent, or a hexadecimal
# float with a binary exponent; the last two may end in d, D, f or F.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
_HEX_FLOAT = r"0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
SCORE_PATTERN = r"\A[+-]?(?:NaN|Infinity|" + _DECIMAL + "|" + _HEX_FLOAT + r")\z"


def parse_year(col: Column | str) -> Column:
    """Year text as ``int``: optional sign then ASCII digits, no padding, 32-bit."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(YEAR_PATTERN), c.try_cast("int"))


def parse_score(col: Column | str) -> Column:
    """Score text as ``double`` under Java's number grammar, after trimming.

    ``NaN``, ``Infinity`` and ``-Infinity`` pass and keep their value;
    ``nan``, ``inf``, ``1_000`` and ``0x10`` (no exponent) do not.
    """
    trimmed = trim_text(col)
    return F.when(trimmed.rlike(SCORE_PATTERN), trimmed.try_cast("double"))

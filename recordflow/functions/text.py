"""Whitespace, case and rounding helpers that behave like Python's ``str``
methods and ``round`` but run as native Spark expressions.

Spark's ``trim`` removes only spaces unless told otherwise, and ``initcap`` only
capitalises after spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace: Unicode White_Space plus the information
# separators U+001C to U+001F, which Python's str.isspace() also accepts.
WHITESPACE_CLASS = r"\s\x{1c}-\x{1f}"
WHITESPACE = "".join(map(chr, (*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
_WS_RUN = rf"(?U)[{WHITESPACE_CLASS}]+"
# A run of letters or a run of non-letters; title case capitalises the first
# character of every letter run.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (and U+001C..U+001F)."""
    return F.btrim(c, F.lit(WHITESPACE))


def collapse_spaces(c: Column) -> Column:
    """Replace each whitespace run with a single space."""
    return F.regexp_replace(c, _WS_RUN, " ")


def blank_to_null(c: Column) -> Column:
    """Null for an empty string, otherwise the value."""
    return F.nullif(c, F.lit(""))


# Marks a space inserted before a letter so that ``initcap`` capitalises
# it; removed again afterwards. Text that already holds the marker takes the
# slower letter-run path, so no input can be confused with an insertion.
_TITLE_MARK = "\u0000"
# A character that is neither a letter nor a space, followed by a letter.
_BEFORE_LETTER = r"([^\p{L} ])(?=\p{L})"


def _title_by_runs(c: Column) -> Column:
    pieces = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(pieces, F.initcap), ""))


def title(c: Column) -> Column:
    """Title case: a letter that starts the text or follows a non-letter is
    upper case, every other letter lower case (``o'neil`` -> ``O'Neil``).

    ``initcap`` lower-cases the text and capitalises the first character
    and every character after a space. A marked space is inserted after
    each other non-letter that precedes a letter, ``initcap`` runs once,
    and the marked spaces are removed: native string functions only, with
    no per-piece lambda. The result equals title-casing each letter run on
    its own."""
    marked = F.regexp_replace(c, _BEFORE_LETTER, "$1" + _TITLE_MARK + " ")
    fast = F.replace(F.initcap(marked), F.lit(_TITLE_MARK + " "), F.lit(""))
    return F.when(c.contains(_TITLE_MARK), _title_by_runs(c)).otherwise(fast)


def round_n(x: Column, n: int) -> Column:
    """Round a double to ``n`` places the way Python's ``round`` does: to the
    decimal nearest the exact binary value, ties to even.

    ``format_number`` rounds the exact binary value half-even; ``round`` and
    ``bround`` round the shortest decimal representation instead, which
    differs on values such as 2.675.
    """
    text = F.regexp_replace(F.format_number(x, n), ",", "")
    return F.when(x.isNotNull(), text.try_cast("double"))


def plain_number_pattern(signed: bool = True, exponent: bool = True) -> str:
    """Regex for a plain decimal number: optional sign, digits with an
    optional fraction, optional exponent. No commas, words, nan or inf."""
    sign = "[+-]?" if signed else ""
    exp = "([eE][+-]?[0-9]+)?" if exponent else ""
    return rf"^{sign}([0-9]+(\.[0-9]*)?|\.[0-9]+){exp}$"

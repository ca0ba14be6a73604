"""Lenient readers for numbers, dates and times held as raw text.

Landing files keep prices and times as text.  Spark's own casts accept more
than a data contract should (``'1.5d'``, ``'0x1p3'``, ``'inf'``) and raise on
bad input under ANSI mode, so each reader first checks the trimmed text
against a strict pattern and only then applies ``try_cast``.  Text that does
not match reads as NULL.  All readers are plain column expressions and stay
inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent literal with an optional sign, or NaN / Infinity.
NUMBER_PATTERN = (
    r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    r"|^[+-]?(NaN|Infinity)\z"
)

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss[.fraction] on a 24-hour clock.
TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                     r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?)?\z")

# Text that starts with yyyy-MM-dd followed by nothing, a space or a T.
DATE_PREFIX_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].*)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(c: Column | str) -> Column:
    """Double value of text that reads as a number, else NULL (NaN and ±Infinity included)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def timestamp_from_text(c: Column | str) -> Column:
    """``timestamp_ntz`` of text naming a real date or date-time, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def date_from_text(c: Column | str) -> Column:
    """Date of text that starts with a real ``yyyy-MM-dd``, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PREFIX_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def weekend_flag(day: Column | str) -> Column:
    """True on Saturday and Sunday, false on other days, NULL for a NULL date."""
    return F.dayofweek(_col(day)).isin(1, 7)


def listed_spelling(c: Column | str, listed: tuple[str, ...]) -> Column:
    """The listed value that text spells, else NULL.

    Outer white space, letter case and whether accents are composed make no
    difference, and space, hyphen and underscore count as one character.
    """
    def plain(value: str) -> str:
        return unicodedata.normalize("NFC", value).lower().replace("-", " ").replace("_", " ")

    text = F.translate(F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")), "-_", "  ")
    # Only letters of listed values can matter, so only these are composed.
    for letter in sorted({x for value in listed for x in plain(value) if unicodedata.normalize("NFD", x) != x}):
        text = F.replace(text, F.lit(unicodedata.normalize("NFD", letter)), F.lit(letter))
    return F.coalesce(*(F.when(text == plain(value), F.lit(value)) for value in listed))

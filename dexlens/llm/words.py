"""Word and line arrays of a text column, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_CLASS = r"\x20\x09-\x0D"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    parts = F.split(trimmed, f"[{SPACE_CLASS}]+")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(parts)


def lines_of(text: Column) -> Column:
    """The lines of ``text``, separated by line feeds; one empty line for a null text."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def has_word(line: Column) -> Column:
    return line.rlike(f"[^{SPACE_CLASS}]")

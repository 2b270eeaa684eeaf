"""Text expressions: whole-word search, JSON helpers and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_regex_literal(text: str) -> str:
    """Quote ``text`` for a Java regular expression, so it matches literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def contains_word(col, term: str) -> Column:
    """True when ``term`` occurs in ``col`` as a whole word.

    Case-sensitive; the characters just before and after must not be letters or digits (or must be
    the ends), so ``-`` separates the words of a trace id. The cheap ``contains`` runs first.
    """
    c = _col(col)
    pattern = "(?<![\\p{L}\\p{N}])" + java_regex_literal(term) + "(?![\\p{L}\\p{N}])"
    return c.contains(term) & c.rlike(pattern)


def round_half_away(col, digits: int = 0) -> Column:
    """Round half away from zero on the value's shortest decimal form (Spark ``round``)."""
    return F.round(_col(col).cast("double"), digits)


def json_long(col) -> Column:
    """A text attribute read as a whole number; anything else is null."""
    return F.when(_col(col).rlike("^\\s*-?[0-9]+\\s*$"), F.trim(_col(col)).try_cast("long"))

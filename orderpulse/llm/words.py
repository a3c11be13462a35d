"""Word splitting as column expressions, shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters that are neither digits nor lower-case letters.
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def space_words(text: Column) -> Column:
    """Words between runs of ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z alone, leaving every other letter as it is.

    ``lower`` does that for plain ASCII texts and is much faster than
    ``translate``, which only texts with other characters need.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def plain_text(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters, one space apart.

    Everything else counts as a gap; a null text gives an empty one.
    """
    return F.btrim(F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATOR_RUN, " "), F.lit(" "))


def split_plain(plain: Column) -> Column:
    """The words of a text that ``plain_text`` made."""
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))

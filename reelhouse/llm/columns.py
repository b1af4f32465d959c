"""Column expressions that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space.
BREAKS = "[\\x20\\x09-\\x0D]+"


def text_or_empty(text: Column) -> Column:
    """The text, or an empty string for a null."""
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The text's words in order, unchanged; an empty array for a null or blank text."""
    return F.filter(F.split(text_or_empty(text), BREAKS), lambda word: word != "")


def has_word(text: Column) -> Column:
    """Whether a text holds anything but ASCII white space."""
    return text.rlike("[^\\x20\\x09-\\x0D]")

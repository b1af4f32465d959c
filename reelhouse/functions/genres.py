"""Column expressions for pipe-joined genre lists."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse import taxonomy
from reelhouse.functions.text import utrim


def tokens(col: Column, separators: str = "|") -> Column:
    """Split on any of ``separators``, trim each piece and drop empty pieces (order kept)."""
    pattern = "[" + "".join("\\" + ch for ch in separators) + "]"
    parts = F.split(col, pattern)
    return F.filter(F.transform(parts, utrim), lambda t: t != "")


def _identity(c: Column) -> Column:
    return c


def _literal_map(mapping: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def standardize(
    col: Column,
    subgenres: Mapping[str, str],
    standard: Iterable[str] = taxonomy.STANDARD_GENRES,
    separators: str = "|",
    ignore_case: bool = False,
) -> Column:
    """Standard genres of a raw list, first-seen order, no repeats, joined by '|'; else 'Unknown'.

    A token that is a standard genre is kept; otherwise it maps through ``subgenres``; anything
    else (mood tags, unknown words) is dropped. Matching is exact unless ``ignore_case``.
    """
    std = list(standard)
    if ignore_case:
        std_map = {g.lower(): g for g in std}
        sub_map = {k.lower(): v for k, v in subgenres.items()}
        key = F.lower
    else:
        std_map = {g: g for g in std}
        sub_map = dict(subgenres)
        key = _identity
    std_lit = _literal_map(std_map)
    sub_lit = _literal_map(sub_map)
    mapped = F.transform(
        tokens(col, separators),
        lambda t: F.coalesce(F.try_element_at(std_lit, key(t)), F.try_element_at(sub_lit, key(t))),
    )
    kept = F.array_distinct(F.array_compact(mapped))
    return F.when(F.size(kept) > 0, F.array_join(kept, "|")).otherwise(F.lit(taxonomy.UNKNOWN))


def primary_of_standard(col: Column) -> Column:
    """First name of a standardized list, or 'Unknown'."""
    return F.when(
        col.isNull() | (col == taxonomy.UNKNOWN) | (col == ""), F.lit(taxonomy.UNKNOWN)
    ).otherwise(F.substring_index(col, "|", 1))


def primary_genre(col: Column) -> Column:
    """Text before the first '|', trimmed; null or empty input gives 'Unknown'.

    A leading pipe gives the empty string, as the first piece is empty.
    """
    return F.when(col.isNull() | (col == ""), F.lit(taxonomy.UNKNOWN)).otherwise(
        utrim(F.substring_index(col, "|", 1))
    )


def whitelist(col: Column, allowed: Iterable[str] = taxonomy.PAGE_GENRES) -> Column:
    """Array form of the recognised names in an array of raw tokens, matched ignoring case.

    Each name appears once, at its first position, in the allowed list's spelling.
    """
    lookup = _literal_map({g.lower(): g for g in allowed})
    mapped = F.transform(col, lambda t: F.try_element_at(lookup, F.lower(utrim(t))))
    return F.array_distinct(F.array_compact(mapped))


def whitelist_text(col: Column, allowed: Iterable[str] = taxonomy.PAGE_GENRES) -> Column:
    """Recognised names of a '|'-joined list, joined by '|'; null when none match."""
    kept = whitelist(tokens(col), allowed)
    return F.when(F.size(kept) > 0, F.array_join(kept, "|"))

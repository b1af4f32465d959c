"""Derived title features: decade, era, recency, weighted score, popularity and runtime bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import taxonomy
from reelhouse.functions.genres import primary_genre
from reelhouse.functions.numbers import rint_places
from reelhouse.operators.quantiles import exact_quantiles
from reelhouse.operators.scalar import attach_row

EN_DASH = "–"


def decade(year: Column) -> Column:
    """1994 -> '1990s'; null -> 'Unknown'."""
    d = (F.floor(year / 10) * 10).cast("long").cast("string")
    return F.when(year.isNull(), F.lit(taxonomy.UNKNOWN)).otherwise(F.concat(d, F.lit("s")))


def era(year: Column) -> Column:
    """Release era label; ranges use an en dash."""
    return (
        F.when(year.isNull(), F.lit(taxonomy.UNKNOWN))
        .when(year >= 2020, F.lit("2020s"))
        .when(year >= 2015, F.lit(f"2015{EN_DASH}2019"))
        .when(year >= 2010, F.lit(f"2010{EN_DASH}2014"))
        .when(year >= 2000, F.lit("2000s"))
        .when(year >= 1990, F.lit("1990s"))
        .otherwise(F.lit("Pre-1990"))
    )


def is_recent(year: Column, since: int = 2018) -> Column:
    """1 when the year is ``since`` or later, else 0 (null included)."""
    return F.when(year >= since, F.lit(1)).otherwise(F.lit(0))


def vote_weighted_score(rating: Column, votes: Column) -> Column:
    """rating * log10(votes + 1), rounded half to even at 3 places; null rating gives null."""
    return rint_places(rating * F.log10(votes.cast("double") + F.lit(1.0)), 3)


def runtime_category(runtime: Column) -> Column:
    return (
        F.when(runtime.isNull(), F.lit(taxonomy.UNKNOWN))
        .when(runtime < 60, F.lit("Short (<1h)"))
        .when(runtime <= 90, F.lit(f"Standard (1{EN_DASH}1.5h)"))
        .when(runtime <= 120, F.lit(f"Long (1.5{EN_DASH}2h)"))
        .otherwise(F.lit("Epic (2h+)"))
    )


def add_decade(df: DataFrame) -> DataFrame:
    return df.withColumn("decade", decade(F.col("year")))


def add_era(df: DataFrame) -> DataFrame:
    return df.withColumn("era", era(F.col("year")))


def add_is_recent(df: DataFrame, since: int = 2018) -> DataFrame:
    return df.withColumn("is_recent", is_recent(F.col("year"), since))


def add_vote_weighted_score(df: DataFrame) -> DataFrame:
    return df.withColumn("vote_weighted_score", vote_weighted_score(F.col("imdb_rating"), F.col("votes")))


def add_runtime_category(df: DataFrame) -> DataFrame:
    return df.withColumn("runtime_category", runtime_category(F.col("runtime_min")))


def add_primary_genre(df: DataFrame) -> DataFrame:
    return df.withColumn("genre_primary", primary_genre(F.col("genres")))


def vote_cuts(df: DataFrame, cuts: Sequence[str] = ("0.33", "0.66")) -> DataFrame:
    """One row: n, q33 and q66 (exact, interpolated, unrounded decimals) of ``votes``."""
    return exact_quantiles(df, "votes", cuts, names=["q33", "q66"])


def add_popularity_tier(
    df: DataFrame, cuts: Sequence[str] = ("0.33", "0.66"), basis: DataFrame | None = None
) -> DataFrame:
    """'High' if votes >= the upper cut, 'Medium' if >= the lower cut, else 'Low'.

    Cuts are exact quantiles over this batch; comparisons are exact in decimal, so equal votes
    always share a tier and an all-equal batch is all 'High'. ``basis`` is a frame with the same
    ``votes`` values as ``df`` to take the cuts from (a stored copy, for instance), so the cut
    passes scan it instead of recomputing the plan that produced ``df``.
    """
    return tier_by_cuts(df, vote_cuts(df if basis is None else basis, cuts))


def tier_by_cuts(df: DataFrame, q: DataFrame) -> DataFrame:
    """``popularity_tier`` by the vote cuts ``q33`` and ``q66`` of the one-row table ``q``."""
    v = F.col("votes").cast("decimal(38,6)")
    tier = (
        F.when(v >= F.col("q66"), F.lit("High"))
        .when(v >= F.col("q33"), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )
    out = attach_row(df, q.select("q33", "q66")).withColumn("popularity_tier", tier)
    return out.drop("q33", "q66")


def add_title_features(df: DataFrame, vote_basis: DataFrame | None = None) -> DataFrame:
    """All derived columns, in the order the catalogue builds them (see add_popularity_tier)."""
    out = add_decade(df)
    out = add_era(out)
    out = add_is_recent(out)
    out = add_vote_weighted_score(out)
    out = add_popularity_tier(out, basis=vote_basis)
    out = add_runtime_category(out)
    return add_primary_genre(out)

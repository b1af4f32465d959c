"""Storage form of catalogue rows: storage types, defaults and schema checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.numbers import storage_decimal, storage_int

_SMALLINT = (-32768, 32767)


def _no_nan(df: DataFrame) -> DataFrame:
    out = df
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out = out.withColumn(f.name, F.nanvl(F.col(f.name), F.lit(None)))
    return out


def _outside(col: Column, lo: float, hi: float) -> Column:
    return col.isNotNull() & ((col < lo) | (col > hi))


def title_reject_reason(df: DataFrame) -> Column:
    """Comma-joined names of the storage checks a cleaned title row fails; null when it passes."""
    rounded_runtime = F.round(F.col("runtime_min").cast("decimal(30,6)"), 0)
    rounded_rating = F.round(F.col("imdb_rating").cast("decimal(30,6)"), 1)
    checks = [
        (F.col("imdb_id").isNull(), "null imdb_id"),
        (F.col("title").isNull(), "null title"),
        (~F.coalesce(F.col("content_type").isin("movie", "tv_show"), F.lit(False)), "bad content_type"),
        (F.col("popularity_tier").isNotNull() & ~F.col("popularity_tier").isin("High", "Medium", "Low"),
         "bad popularity_tier"),
        (_outside(rounded_rating, -99.9, 99.9), "imdb_rating out of range"),
        (_outside(F.col("year"), *_SMALLINT), "year out of range"),
        (_outside(rounded_runtime, *_SMALLINT), "runtime_min out of range"),
        (_outside(F.col("rank"), *_SMALLINT), "rank out of range"),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for c, name in checks]))
    return F.when(F.size(reasons) > 0, F.array_join(reasons, ", "))


def titles_storage_form(df: DataFrame) -> DataFrame:
    """Cleaned titles in the stored ``titles`` types; ``created_at`` is the write time."""
    return df.select(
        "imdb_id", "title", "content_type", "year", "decade", "era",
        F.coalesce(F.col("is_recent"), F.lit(0)).cast("int").alias("is_recent"),
        storage_decimal(F.col("imdb_rating"), 3, 1).alias("imdb_rating"),
        F.coalesce(F.col("votes"), F.lit(0)).cast("bigint").alias("votes"),
        storage_decimal(F.col("vote_weighted_score"), 8, 3).alias("vote_weighted_score"),
        "popularity_tier",
        storage_int(F.col("runtime_min")).alias("runtime_min"),
        "runtime_category", "genres", "genre_primary", "certificate", "plot",
        F.col("rank").cast("int").alias("rank"),
        F.current_timestamp().alias("created_at"), *[c for c in ("row_order",) if c in df.columns],
    )


def conform_titles(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned titles into (rows in storage form, rejected rows with a ``reason``).

    Keeps the 18 title columns, turns NaN into null, applies storage types rounding half away
    from zero, defaults null votes and is_recent to 0. A row fails when its id or title is null,
    its content_type or popularity_tier is outside the allowed values, or a number is outside its
    storage range; such rows are returned only in the rejects frame.
    """
    order = [c for c in ("row_order",) if c in titles.columns]  # to choose between rows that share an id
    base = _no_nan(titles.select(*schemas.TITLE_COLUMNS, *order))
    checked = base.withColumn("reason", title_reject_reason(base))
    passing = titles_storage_form(checked.where(F.col("reason").isNull()))
    rejects = checked.where(F.col("reason").isNotNull()).withColumn("rejected_at", F.current_timestamp()).drop(*order)
    return passing, rejects


def platforms_storage_form(df: DataFrame) -> DataFrame:
    """Enriched offers in the stored ``platforms`` types (region and content_type_titles dropped)."""
    return df.select(
        "imdb_id", "title", "content_type", "platform", "platform_group", "monetization",
        "presentation",
        storage_decimal(F.col("imdb_rating"), 3, 1).alias("imdb_rating"),
        F.col("year").cast("int").alias("year"),
        "genre_primary",
        storage_decimal(F.col("vote_weighted_score"), 8, 3).alias("vote_weighted_score"),
        F.col("is_recent").cast("int").alias("is_recent"),
        F.current_timestamp().alias("created_at"),
    )


def genre_map_storage_form(df: DataFrame) -> DataFrame:
    return df.select(
        "imdb_id", "title", "genre",
        storage_decimal(F.col("imdb_rating"), 3, 1).alias("imdb_rating"),
        F.col("year").cast("int").alias("year"),
        "content_type",
    )

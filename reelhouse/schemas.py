"""Declared schemas of the raw inputs and the stored catalogue tables."""

from __future__ import annotations

from pyspark.sql import types as T

TITLE_ROWS = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("votes", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("runtime_min", T.DoubleType()),
    T.StructField("genres", T.StringType()),
    T.StructField("certificate", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

OFFER_ROWS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("title", "imdb_id", "content_type", "platform", "platform_group",
                 "monetization", "presentation", "region")
])

# Cleaned titles: the 18 standard columns in their standard order.
CLEAN_TITLES = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("decade", T.StringType()),
    T.StructField("era", T.StringType()),
    T.StructField("is_recent", T.IntegerType()),
    T.StructField("imdb_rating", T.DoubleType()),
    T.StructField("votes", T.LongType()),
    T.StructField("vote_weighted_score", T.DoubleType()),
    T.StructField("popularity_tier", T.StringType()),
    T.StructField("runtime_min", T.DoubleType()),
    T.StructField("runtime_category", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("genre_primary", T.StringType()),
    T.StructField("certificate", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("rank", T.IntegerType()),
])
TITLE_COLUMNS = [f.name for f in CLEAN_TITLES.fields]

# Stored `titles`: one row per imdb_id.
STORED_TITLES = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("decade", T.StringType()),
    T.StructField("era", T.StringType()),
    T.StructField("is_recent", T.IntegerType()),
    T.StructField("imdb_rating", T.DecimalType(3, 1)),
    T.StructField("votes", T.LongType()),
    T.StructField("vote_weighted_score", T.DecimalType(8, 3)),
    T.StructField("popularity_tier", T.StringType()),
    T.StructField("runtime_min", T.IntegerType()),
    T.StructField("runtime_category", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("genre_primary", T.StringType()),
    T.StructField("certificate", T.StringType()),
    T.StructField("plot", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Stored `platforms`: one row per title and offer, no natural key.
STORED_PLATFORMS = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("platform_group", T.StringType()),
    T.StructField("monetization", T.StringType()),
    T.StructField("presentation", T.StringType()),
    T.StructField("imdb_rating", T.DecimalType(3, 1)),
    T.StructField("year", T.IntegerType()),
    T.StructField("genre_primary", T.StringType()),
    T.StructField("vote_weighted_score", T.DecimalType(8, 3)),
    T.StructField("is_recent", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

# Stored `genre_map`: one row per title and genre token, no natural key.
STORED_GENRE_MAP = T.StructType([
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("imdb_rating", T.DecimalType(3, 1)),
    T.StructField("year", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
])

# Title rows that break the storage schema, with the reason.
TITLE_REJECTS = T.StructType(
    [f for f in CLEAN_TITLES.fields]
    + [T.StructField("reason", T.StringType()), T.StructField("rejected_at", T.TimestampType())]
)

STORED_TABLES = {
    "titles": STORED_TITLES,
    "platforms": STORED_PLATFORMS,
    "genre_map": STORED_GENRE_MAP,
    "title_rejects": TITLE_REJECTS,
}

"""Joins and keyed updates between offers, titles and imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import utrim

_BITMAP_BITS = 1 << 24

# Title columns copied onto each offer.
_OFFER_ENRICH = ["imdb_rating", "year", "genre_primary", "vote_weighted_score", "is_recent"]
OFFER_COLUMNS = ["title", "imdb_id", "content_type", "platform", "platform_group",
                 "monetization", "presentation", "region"]
ENRICHED_OFFER_COLUMNS = OFFER_COLUMNS + _OFFER_ENRICH[:4] + ["content_type_titles", "is_recent"]


def _title_side(titles: DataFrame, key: str) -> DataFrame:
    cols = [F.col(key)] + [F.col(c) for c in _OFFER_ENRICH]
    cols.append(F.col("content_type").alias("content_type_titles"))
    if key != "title":
        cols.append(F.col("title").alias("title_titles"))
    return titles.select(*cols)


def enrich_offers_by_id(offers: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join offers to titles on equal imdb_id; a null or empty id matches nothing.

    The offer's title wins unless it is null. An offer matching k titles gives k rows.
    """
    joined = offers.join(_title_side(titles.where(F.col("imdb_id") != ""), "imdb_id"), on="imdb_id", how="left")
    joined = joined.withColumn("title", F.coalesce(F.col("title"), F.col("title_titles")))
    return joined.select(*ENRICHED_OFFER_COLUMNS)


def enrich_offers_by_title(offers: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join offers to every title with exactly the same name (for offers without ids).

    Names are shared by many titles, so far more rows come out than go in. An offer meets its titles as one
    list per decade and is multiplied last. Cleaned titles of one name differ in year or type, which keeps
    these lists short. Offers are dealt over all shuffle partitions, since the few bytes that a task reads
    say little about the rows it returns.
    """
    parts = int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side = _title_side(titles.where(F.col("title").isNotNull()), "title")
    row = F.struct(*[c for c in side.columns if c != "title"])
    lists = side.groupBy("title", F.floor(F.col("year") / 10).alias("_decade")).agg(F.collect_list(row).alias("_titles"))
    joined = offers.repartition(parts, "title").join(lists, on="title", how="left")
    return joined.select(*OFFER_COLUMNS, F.inline_outer("_titles")).select(*ENRICHED_OFFER_COLUMNS)


def name_key(col: Column) -> Column:
    """Title as compared when matching imports to known titles: trimmed and lower-cased."""
    return F.lower(utrim(col))


def possible_matches(df: DataFrame, among: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` may occur in ``among``; all that do occur are kept.

    The keys of ``among`` are hashed into a bitmap of at most 2 MB, which goes to every task. A small batch
    thus meets only the few rows of a large table that can matter to it, and the rest is never shuffled. A
    batch of very many keys fills the bitmap; then more rows stay, and results are still the same.
    """
    place = F.pmod(F.xxhash64(key), F.lit(_BITMAP_BITS)) + 1
    bits = among.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_bucket")
    return found.where(F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(1) == 1).select(*df.columns)


def exclude_known_titles(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop incoming rows whose trimmed, lower-cased title is already known (year and type ignored)."""
    known = existing.select(name_key(F.col("title")).alias("_name")).where(F.col("_name").isNotNull())
    keyed = incoming.withColumn("_name", name_key(F.col("title")))
    return keyed.join(possible_matches(known, keyed, "_name"), on="_name", how="left_anti").drop("_name")


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """The values of the row greatest by ``order`` for each ``key`` (partial aggregation)."""
    best = df.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_v"))
    return best.select(key, *[F.col("_v")[c].alias(c) for c in value_cols])


def update_by_key(
    target: DataFrame, changes: DataFrame, key: str, cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Overwrite ``cols`` of target rows whose ``key`` has a change; never insert.

    When a key has several changes the greatest by ``order`` wins. Null keys never match.
    """
    last = latest_per_key(changes.where(F.col(key).isNotNull()), key, order, cols)
    renamed = last.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_hit", F.lit(True))
    joined = target.join(renamed, on=key, how="left")
    out = [
        (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c))
        for c in target.columns
    ]
    return joined.select(*out)

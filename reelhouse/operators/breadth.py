"""How broad and how exclusive the platforms' catalogues are, from the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import exact_pct
from reelhouse.functions.text import store_key
from reelhouse.session import stage


def _has_id() -> Column:
    """A null or empty id names no title."""
    return F.col("imdb_id") != ""


def _is_one_of(col: str, *values: str) -> Column:
    return store_key(col).isin(*values)


def _labels(df: DataFrame, col: str, label: str) -> DataFrame:
    """Each value of ``col`` as the store compares it, with its smallest spelling."""
    return df.where(F.col(col).isNotNull()).groupBy(store_key(col).alias("_key")).agg(F.min(col).alias(label))


def platform_genre_mix(platforms: DataFrame, genre_map: DataFrame) -> DataFrame:
    """Distinct titles per named platform group and known genre."""
    carried = platforms.where(_has_id() & ~_is_one_of("platform_group", "Not Available", "Other")).select(
        "platform_group", "imdb_id").distinct()
    genres = genre_map.where(_has_id() & ~_is_one_of("genre", "Unknown")).groupBy(
        store_key("genre").alias("_key"), "imdb_id").agg(F.lit(1).alias("one"))
    counted = carried.join(genres, "imdb_id").groupBy("platform_group", "_key").agg(F.count(F.lit(1)).alias("titles"))
    return counted.join(_labels(genre_map, "genre", "genre"), "_key").select("platform_group", "genre", "titles")


def title_platform_count(titles: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per stored title: the number of platforms that carry it and their groups."""
    offers = platforms.where(_has_id() & (F.col("platform") != "") & ~_is_one_of("platform", "Not Available"))
    names = F.array_distinct(F.transform(F.collect_set("platform"), store_key))
    groups = F.array_join(F.sort_array(F.collect_set("platform_group")), "|")
    per_title = offers.groupBy("imdb_id").agg(F.size(names).cast("bigint").alias("platforms"), groups.alias("platform_groups"))
    return titles.select("imdb_id", "title").join(per_title, "imdb_id", "left").select(
        "imdb_id", "title", F.coalesce("platforms", F.lit(0)).cast("bigint").alias("platforms"),
        F.coalesce("platform_groups", F.lit("")).alias("platform_groups"))


def platform_rating_band(platforms: DataFrame) -> DataFrame:
    """Distinct titles per named platform group and rating band, by each title's highest rating.

    A group whose offers all lack an id names no title and gets zeros.
    """
    rated = platforms.where(~_is_one_of("platform_group", "Not Available", "Other")).groupBy(
        F.col("platform_group").alias("platform"), F.when(_has_id(), F.col("imdb_id")).alias("id")).agg(
        F.max("imdb_rating").alias("rating"))
    r = F.when(F.col("id").isNotNull(), F.col("rating"))
    return rated.groupBy("platform").agg(
        F.count_if(r < 6).alias("below_6"), F.count_if((r >= 6) & (r < 7)).alias("from_6"),
        F.count_if((r >= 7) & (r < 8)).alias("from_7"), F.count_if(r >= 8).alias("from_8"),
        F.count_if(F.col("id").isNotNull() & r.isNull()).alias("unrated"))


def platform_overlap(platforms: DataFrame) -> DataFrame:
    """Titles that every two platforms share, and their share of the titles on either."""
    offers = platforms.where((F.col("platform") != "") & ~_is_one_of("platform", "Not Available"))
    carried = offers.where(_has_id()).groupBy(store_key("platform").alias("_key"), "imdb_id").agg(F.lit(1).alias("one")).join(
        _labels(offers, "platform", "platform"), "_key").select("platform", "imdb_id")
    sizes = carried.groupBy("platform").agg(F.count(F.lit(1)).alias("titles"))
    # A title has one name for each platform that carries it, so its pairs stay few.
    names = carried.groupBy("imdb_id").agg(F.sort_array(F.collect_set("platform")).alias("names"))
    after = lambda name, i: F.transform(
        F.slice("names", i + 2, F.size("names")), lambda other: F.struct(name.alias("a"), other.alias("b")))
    shared = names.select(F.explode(F.flatten(F.transform("names", after))).alias("pair")).groupBy(
        F.col("pair.a").alias("platform_a"), F.col("pair.b").alias("platform_b")).agg(F.count(F.lit(1)).alias("shared_titles"))
    of = lambda side: sizes.select(F.col("platform").alias(f"platform_{side}"), F.col("titles").alias(f"titles_{side}"))
    either = F.col("titles_a") + F.col("titles_b") - F.col("shared_titles")
    return shared.join(of("a"), "platform_a").join(of("b"), "platform_b").select(
        "platform_a", "platform_b", "titles_a", "titles_b", "shared_titles",
        exact_pct(F.col("shared_titles"), either).alias("overlap_pct"))


def subscription_bundle(platforms: DataFrame) -> DataFrame:
    """Subscription platforms in the order in which each adds the most titles that those before it lack.

    Titles are first counted per set of platforms that carry them. Each position then takes one small
    aggregation over these sets, and there are as many positions as platforms at most.
    """
    named = platforms.where((F.col("platform") != "") & ~_is_one_of("platform", "Not Available"))
    carried = named.where(_has_id() & _is_one_of("monetization", "flatrate")).select(
        store_key("platform").alias("_key"), "imdb_id").distinct()
    sets = stage(
        carried.join(_labels(named, "platform", "platform"), "_key").groupBy("imdb_id")
        .agg(F.sort_array(F.collect_set("platform")).alias("names")).groupBy("names").agg(F.count(F.lit(1)).alias("titles")),
        "platform-sets")
    per_platform = sets.select(F.explode("names").alias("platform"), "titles", "names")
    sizes = {r.platform: r.n for r in per_platform.groupBy("platform").agg(F.sum("titles").alias("n")).collect()}
    total, covered, rows = sets.agg(F.sum("titles")).first()[0], 0, []
    while covered < (total or 0):
        chosen = F.array(*[F.lit(r[1]) for r in rows]).cast("array<string>")
        best = per_platform.where(~F.arrays_overlap("names", chosen)).groupBy("platform").agg(
            F.sum("titles").alias("new")).orderBy(F.desc("new"), "platform").first()
        covered += best.new
        rows.append((len(rows) + 1, best.platform, sizes[best.platform], best.new, covered))
    found = platforms.sparkSession.createDataFrame(
        rows, "position int, platform string, titles long, new_titles long, covered_titles long")
    return found.withColumn("covered_pct", exact_pct(F.col("covered_titles"), F.lit(total)))

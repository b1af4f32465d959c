"""Reports on the stored catalogue: KPIs, breakdowns, rankings, trends and dashboard views.

``titles``, ``platforms`` and ``genre_map`` are the stored tables. Text that groups rows compares
ignoring case and accents, as the store does; each group is labelled with its smallest spelling
in code-point order. Means are exact decimal means rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.numbers import exact_mean, exact_pct, mean_of_parts, mean_parts
from reelhouse.functions.text import store_key
from reelhouse.operators import ranking
from reelhouse.operators.scalar import attach_row, value_of_group

UNKNOWN = "Unknown"


def _known(col: str) -> Column:
    """Not null and not 'Unknown' in any case or accents."""
    return F.col(col).isNotNull() & (store_key(col) != F.lit(UNKNOWN))


def _grouped(df: DataFrame, col: str, label: str, *aggs: Column) -> DataFrame:
    """Group by ``col`` as the store compares it; label groups with their smallest spelling."""
    g = df.groupBy(store_key(col).alias("_key")).agg(F.min(F.col(col)).alias(label), *aggs)
    return g.drop("_key")


def _rating(col: str = "imdb_rating") -> Column:
    return F.col(col).cast("double")


# ---- aggregations -------------------------------------------------------------------------

def catalog_summary(titles: DataFrame) -> DataFrame:
    """Headline KPIs; on an empty table every column but total_titles (0) is null."""
    def flag_sum(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return titles.agg(
        F.count(F.lit(1)).alias("total_titles"),
        flag_sum(F.col("content_type") == "movie").alias("total_movies"),
        flag_sum(F.col("content_type") == "tv_show").alias("total_shows"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        exact_mean(F.col("runtime_min"), 0).alias("avg_runtime_min"),
        F.min("year").alias("earliest_year"),
        F.max("year").alias("latest_year"),
        F.sum("is_recent").cast("bigint").alias("titles_post_2018"),
    )


def rating_by_content_type(titles: DataFrame) -> DataFrame:
    return titles.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("total"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        F.max(_rating()).alias("highest_rating"),
        F.min(_rating()).alias("lowest_rating"),
        exact_mean(F.col("vote_weighted_score"), 2).alias("avg_weighted_score"),
    )


def _grand_total(col: str) -> Column:
    """Sum of ``col`` over a whole grouped report.

    Only used on reports with one row per genre, platform group or year, so the keyless window
    gathers at most a few hundred rows into one task, never the titles themselves.
    """
    return F.sum(col).over(Window.partitionBy())

def primary_genre_share(titles: DataFrame) -> DataFrame:
    """Per known primary genre: count, means and share of the known-genre total."""
    g = _grouped(
        titles.where(_known("genre_primary")), "genre_primary", "genre",
        F.count(F.lit(1)).alias("title_count"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        exact_mean(F.col("vote_weighted_score"), 2).alias("avg_weighted_score"),
    )
    total = _grand_total("title_count")
    return g.withColumn("pct_of_total", exact_pct(F.col("title_count"), total)).orderBy(
        F.desc("title_count"), "genre"
    )


def _genre_rows_known(genre_map: DataFrame) -> DataFrame:
    return genre_map.where(_known("genre"))


def _title_parts(
    df: DataFrame, col: str, per_type: dict[str, str], means: dict[str, str] | None = None,
    mins: dict[str, str] | None = None, maxs: dict[str, str] | None = None, units: list[str] | None = None,
) -> DataFrame:
    """What :func:`_from_parts` needs, per group of ``col`` (as the store compares it) and unit.

    Several distinct counts in one aggregation make Spark copy every row once per distinct
    expression. Here the rows are first reduced to one per (group, imdb_id), carrying partial
    sums and flags, and the groups are then formed from those, so each row is shuffled once.
    Rows without an imdb_id still count towards the means, minimums and maximums.
    """
    units = units or []
    has_id = F.col("imdb_id").isNotNull()
    first, second = [F.min(F.col(col)).alias("_label")], [F.min("_label").alias("_label"), F.count("imdb_id").alias("_titles")]
    for ct, name in per_type.items():
        first.append(F.max(has_id & (F.col("content_type") == ct)).alias(f"_t_{name}"))
        second.append(F.count_if(F.col(f"_t_{name}")).alias(f"_t_{name}"))
    for name, src in (means or {}).items():
        total, n = mean_parts(F.col(src))
        first += [total.alias(f"_s_{name}"), n.alias(f"_n_{name}")]
        second += [F.sum(f"_{part}_{name}").alias(f"_{part}_{name}") for part in "sn"]
    for take, ends in ((F.min, mins or {}), (F.max, maxs or {})):
        first += [take(src).alias(f"_end_{name}") for name, src in ends.items()]
        second += [take(f"_end_{name}").alias(f"_end_{name}") for name in ends]
    return df.groupBy(*units, store_key(col).alias("_key"), "imdb_id").agg(*first).groupBy(*units, "_key").agg(*second)


def _from_parts(
    parts: DataFrame, label: str, titles: str, per_type: dict[str, str], means: dict[str, str] | None = None,
    mins: dict[str, str] | None = None, maxs: dict[str, str] | None = None,
) -> DataFrame:
    """Per group: its smallest spelling as ``label``, distinct imdb_ids, overall in ``titles`` and per content
    type (``per_type`` maps a type to its output column), plus row-level means, minimums and maximums
    (output column -> input column). ``_key`` is the group as the store compares it.
    """
    aggs = [F.min("_label").alias(label), F.sum("_titles").alias(titles)]
    aggs += [mean_of_parts(F.sum(f"_s_{name}"), F.sum(f"_n_{name}"), 2).alias(name) for name in means or {}]
    aggs += [F.min(f"_end_{name}").alias(name) for name in mins or {}]
    aggs += [F.max(f"_end_{name}").alias(name) for name in maxs or {}]
    return parts.groupBy("_key").agg(*aggs, *[F.sum(f"_t_{name}").alias(name) for name in per_type.values()])


def _grouped_titles(df: DataFrame, col: str, label: str, titles: str, *measures: dict[str, str]) -> DataFrame:
    return _from_parts(_title_parts(df, col, *measures), label, titles, *measures).drop("_key")


def genre_distribution(genre_map: DataFrame) -> DataFrame:
    g = _grouped_titles(
        _genre_rows_known(genre_map), "genre", "genre", "unique_titles",
        {"movie": "movies", "tv_show": "shows"}, {"avg_rating": "imdb_rating"},
    )
    return g.select("genre", "unique_titles", "avg_rating", "movies", "shows").orderBy(
        F.desc("unique_titles"), "genre"
    )


def era_summary(titles: DataFrame) -> DataFrame:
    """Per known era: counts, means and the alphabetically last title (ignoring case/accents)."""
    known = titles.where(_known("era")).withColumn("_era", store_key("era"))
    g = known.groupBy("_era").agg(
        F.min("era").alias("era"),
        F.count(F.lit(1)).alias("total_titles"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        exact_mean(F.col("vote_weighted_score"), 2).alias("avg_weighted_score"),
        F.max(store_key("title")).alias("_top"),
    )
    top = known.join(F.broadcast(g.select("_era", "_top")), "_era").where(store_key("title") == F.col("_top"))
    sample = top.groupBy("_era").agg(F.min("title").alias("sample_title"))
    return g.join(sample, "_era", "left").drop("_era", "_top").orderBy("era")


def dominant_genres(genre_map: DataFrame, min_titles: int = 3) -> DataFrame:
    g = _grouped(
        _genre_rows_known(genre_map), "genre", "genre",
        F.count_distinct("imdb_id").alias("title_count"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        F.count_if(F.col("content_type") == "movie").alias("movies"),
        F.count_if(F.col("content_type") == "tv_show").alias("shows"),
    )
    return g.where(F.col("title_count") >= min_titles).orderBy(F.desc("avg_rating"), "genre")


def runtime_vs_rating(titles: DataFrame) -> DataFrame:
    g = _grouped(
        titles.where(_known("runtime_category")), "runtime_category", "runtime_category",
        F.count(F.lit(1)).alias("title_count"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        exact_mean(F.col("runtime_min"), 0).alias("avg_runtime_min"),
    )
    return g.orderBy(F.desc("avg_rating"), "runtime_category")


def certificate_breakdown(titles: DataFrame) -> DataFrame:
    """Per certificate other than null, empty or 'Unknown' (any case)."""
    keep = _known("certificate") & (F.col("certificate") != "")
    g = _grouped(
        titles.where(keep), "certificate", "certificate",
        F.count(F.lit(1)).alias("title_count"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
    )
    return g.orderBy(F.desc("title_count"), "certificate")


def platform_summary(platforms: DataFrame) -> DataFrame:
    """Per platform group (none left out): distinct titles, mean rating and share of rows."""
    g = _grouped(
        platforms, "platform_group", "platform",
        F.count_distinct("imdb_id").alias("titles"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
        F.count(F.lit(1)).alias("_rows"),
    )
    total = _grand_total("_rows")
    return (
        g.withColumn("share_pct", exact_pct(F.col("_rows"), total))
        .drop("_rows")
        .orderBy(F.desc("titles"), "platform")
    )


def _named_platforms(platforms: DataFrame) -> DataFrame:
    pg = F.col("platform_group")
    return platforms.where(
        pg.isNotNull() & (pg != "") & ~store_key(pg).isin("Not Available", "Other")
    )


# What the two dashboard views measure per group: titles by type, means, minimums and maximums.
PLATFORM_MEASURES = ({}, {"avg_rating": "imdb_rating", "avg_weighted_score": "vote_weighted_score"})
GENRE_MEASURES = (
    {"movie": "movies", "tv_show": "shows"}, {"avg_rating": "imdb_rating"}, {"oldest_year": "year"}, {"newest_year": "year"})


def platform_parts(platforms: DataFrame, units: list[str] | None = None) -> DataFrame:
    """Partial sums for :func:`platform_kpis_from_parts`, per named platform group and unit.

    Genres are reduced to one row per platform and genre before they are counted.
    """
    named, units = _named_platforms(platforms), units or []
    sums = named.groupBy(*units, store_key("platform_group").alias("_key")).agg(F.sum("is_recent").alias("_recent"))
    genres = named.groupBy(*units, store_key("platform_group").alias("_key"), store_key("genre_primary").alias("_genre")).agg(
        F.lit(0).alias("_titles"))
    parts = _title_parts(named, "platform_group", *PLATFORM_MEASURES, units=units)
    return parts.unionByName(sums, True).unionByName(genres, True)


def platform_kpis_from_parts(parts: DataFrame) -> DataFrame:
    """KPIs per named platform group, unordered."""
    genres = parts.where("_genre is not null").select("_key", "_genre").distinct().groupBy("_key").agg(
        F.count(F.lit(1)).alias("genre_diversity"))
    recent = parts.groupBy("_key").agg(F.sum("_recent").cast("bigint").alias("recent_titles"))
    g = _from_parts(parts, "platform", "total_titles", *PLATFORM_MEASURES).join(recent, "_key").join(genres, "_key", "left")
    return g.drop("_key").withColumn("genre_diversity", F.coalesce("genre_diversity", F.lit(0)).cast("bigint")).withColumn(
        "platform_share_pct", exact_pct(F.col("total_titles"), _grand_total("total_titles")))


def platform_comparison(platforms: DataFrame) -> DataFrame:
    return platform_comparison_from_parts(platform_parts(platforms))


def platform_comparison_from_parts(parts: DataFrame) -> DataFrame:
    return platform_kpis_from_parts(parts).select(
        "platform", "total_titles", "avg_rating", "avg_weighted_score", "recent_titles",
        "genre_diversity", "platform_share_pct",
    ).orderBy(F.desc("avg_weighted_score"), "platform")


def genre_parts(genre_map: DataFrame, units: list[str] | None = None) -> DataFrame:
    """Partial sums for :func:`genre_performance_from_parts`, per known genre and unit."""
    return _title_parts(_genre_rows_known(genre_map), "genre", *GENRE_MEASURES, units=units)


def genre_performance_from_parts(parts: DataFrame) -> DataFrame:
    g = _from_parts(parts, "genre", "total_titles", *GENRE_MEASURES)
    return g.select("genre", "total_titles", "avg_rating", "oldest_year", "newest_year", "movies", "shows")


def genre_performance(genre_map: DataFrame) -> DataFrame:
    return genre_performance_from_parts(genre_parts(genre_map))


def vw_genre_performance(parts: DataFrame, view: str = "vw_genre_performance") -> DataFrame:
    """The genre dashboard's view, from the stored partial sums of the genre rows."""
    out = genre_performance_from_parts(parts)
    out.createOrReplaceTempView(view)
    return out


def vw_platform_kpis(parts: DataFrame, view: str = "vw_platform_kpis") -> DataFrame:
    """The platform dashboard's view, from the stored partial sums of the platform rows."""
    out = platform_kpis_from_parts(parts).select(
        "platform", "total_titles", "avg_rating", "avg_weighted_score", "genre_diversity",
        "recent_titles", "platform_share_pct",
    )
    out.createOrReplaceTempView(view)
    return out


# ---- dashboard tables ---------------------------------------------------------------------

def yearly_trend(titles: DataFrame) -> DataFrame:
    return (
        titles.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("titles"), exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"))
        .orderBy("year")
    )


def rating_histogram(titles: DataFrame, width: str = "0.5") -> DataFrame:
    """Titles per rating bucket of ``width``; null ratings form one bucket with null bounds."""
    w = F.lit(width).cast("decimal(4,2)")
    start = (F.floor(F.col("imdb_rating").cast("decimal(10,3)") / w) * w).cast("double")
    g = titles.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("titles"))
    return g.select(
        "bucket_start", (F.col("bucket_start") + F.lit(float(width))).alias("bucket_end"), "titles"
    ).orderBy(F.asc_nulls_last("bucket_start"))


def recent_share(titles: DataFrame) -> DataFrame:
    g = titles.agg(F.count(F.lit(1)).alias("titles"), F.sum("is_recent").cast("bigint").alias("recent_titles"))
    return g.withColumn("recent_pct", exact_pct(F.col("recent_titles"), F.col("titles")))


def content_mix(df: DataFrame, by: str, distinct_titles: bool = False) -> DataFrame:
    """Films and shows per ``by`` group: rows, or distinct imdb_id when ``distinct_titles``."""
    ct = F.col("content_type")
    if distinct_titles:
        g = _grouped_titles(df, by, by, "titles", {"movie": "movies", "tv_show": "tv_shows"})
        return g.select(by, "movies", "tv_shows", "titles")
    else:
        aggs = [
            F.count_if(ct == "movie").alias("movies"),
            F.count_if(ct == "tv_show").alias("tv_shows"),
            F.count(F.lit(1)).alias("total"),
        ]
    return _grouped(df, by, by, *aggs)


# ---- window reports -----------------------------------------------------------------------

def _with_title_ranks(titles: DataFrame, by_rating: dict[str, Column] | None = None) -> DataFrame:
    """Ranks by score, overall and in the title's type, and quartile (and ranks ``by_rating``) by rating."""
    ties = [F.col("imdb_id").asc_nulls_last()]
    out = ranking.sorted_ranks(
        titles, F.col("vote_weighted_score"), ties, {"overall_rank": None, "rank_in_type": F.col("content_type")})
    out = ranking.sorted_ranks(out, F.col("imdb_rating"), ties, by_rating or {}, number="_qrn")
    out = attach_row(out, out.agg(F.count(F.lit(1)).alias("_n")))
    return out.withColumn("rating_quartile", ranking.ntile(F.col("_qrn"), F.col("_n"), 4)).drop("_qrn", "_n")


def rank_titles(titles: DataFrame) -> DataFrame:
    out = _with_title_ranks(titles.select(
        "imdb_id", "title", "content_type", "year", "imdb_rating", "votes", "vote_weighted_score"))
    return out.select(
        "imdb_id", "title", "content_type", "year", _rating().alias("imdb_rating"), "votes",
        F.col("vote_weighted_score").cast("double").alias("vote_weighted_score"),
        "overall_rank", "rank_in_type", "rating_quartile",
    ).orderBy("overall_rank", "imdb_id")


def rank_within_genre(titles: DataFrame) -> DataFrame:
    known = titles.where(_known("genre_primary")).select(
        "imdb_id", "genre_primary", "title", "content_type", "year", "imdb_rating", "vote_weighted_score")
    out = ranking.sorted_ranks(
        known, F.col("imdb_rating"), [F.col("imdb_id").asc_nulls_last()], {"rank_in_genre": store_key("genre_primary")})
    return out.select(
        "imdb_id", F.col("genre_primary").alias("genre"), "title", "content_type", "year",
        _rating().alias("imdb_rating"),
        F.col("vote_weighted_score").cast("double").alias("vote_weighted_score"), "rank_in_genre",
    ).orderBy("genre", "rank_in_genre", "imdb_id")


def vw_titles_enriched(titles: DataFrame, view: str = "vw_titles_enriched") -> DataFrame:
    out = _with_title_ranks(
        titles.drop("genres", "plot", "rank", "created_at"), {"rank_in_genre": store_key("genre_primary")})
    out = out.select(
        "imdb_id", "title", "content_type", "year", "era", "decade", "is_recent",
        _rating().alias("imdb_rating"), "votes",
        F.col("vote_weighted_score").cast("double").alias("vote_weighted_score"),
        "popularity_tier", "runtime_min", "runtime_category", "genre_primary", "certificate",
        "overall_rank", "rank_in_type", "rank_in_genre", "rating_quartile",
    )
    out.createOrReplaceTempView(view)
    return out


def _mean_of(cols: list[Column], places: int) -> Column:
    """Exact mean of the non-null columns among ``cols``, rounded half away from zero."""
    zero = F.lit(0).cast("decimal(10,3)")
    total = zero
    n = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c.cast("decimal(10,3)"), zero)
        n = n + F.when(c.isNotNull(), 1).otherwise(0)
    return F.round(F.try_divide(total, n.cast("decimal(10,0)")), places).cast("double")


def rolling_rating(titles: DataFrame, size: int = 3) -> DataFrame:
    """Mean rating of each dated title and the ``size - 1`` before it, overall and per type."""
    dated = titles.where(F.col("year").isNotNull()).select(
        "imdb_id", "year", "title", "content_type", "imdb_rating"
    )
    by_year = [F.col("year").asc(), F.col("imdb_id").asc_nulls_last()]
    out = ranking.row_numbers(dated, by_year, "_rn")
    by_type = [F.col("content_type").asc_nulls_first(), *by_year]
    out = ranking.row_numbers(out, by_type, "_trn")
    prev = list(range(1, size))
    out = ranking.neighbours(out, "_rn", [(k, ["imdb_rating"], f"_p{k}_") for k in prev])
    out = ranking.neighbours(
        out, "_trn", [(k, ["imdb_rating"], f"_t{k}_") for k in prev], same=["content_type"]
    )
    rating = F.col("imdb_rating")
    overall = _mean_of([rating] + [F.col(f"_p{k}_imdb_rating") for k in prev], 2)
    typed = _mean_of([rating] + [F.col(f"_t{k}_imdb_rating") for k in prev], 2)
    per_year = dated.groupBy("year").agg(F.count(F.lit(1)).alias("titles_same_year"))
    # Stored years fit a smallint, which bounds this table.
    out = out.join(F.broadcast(per_year), "year")
    return out.select(
        "imdb_id", "year", "title", "content_type", _rating().alias("imdb_rating"),
        overall.alias("rolling_3_avg_rating"), typed.alias("rolling_avg_by_type"), "titles_same_year",
    ).orderBy("year", F.desc_nulls_last("imdb_rating"), "imdb_id")


def rating_percentiles(titles: DataFrame) -> DataFrame:
    """Percent rank of the rating within its type, with the neighbouring titles by rating.

    ``next_lower_title`` is the row before in descending rating order (so the higher or equal
    rating) and ``next_higher_title`` the row after: the names are swapped on purpose, as in the
    report this reproduces.
    """
    titles = titles.select("imdb_id", "title", "content_type", "year", "genre_primary", "imdb_rating", "votes")
    ranked = ranking.sorted_ranks(
        titles, F.col("imdb_rating"), [F.col("imdb_id").asc_nulls_last()], {"_r": F.col("content_type")}, descending=False)
    kind = F.coalesce(F.col("content_type"), F.lit(""))
    sizes = titles.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    ranked = ranked.withColumn("_n", value_of_group(sizes, "kind", "n", kind))
    pct = F.when(
        F.col("_n") == 1, F.lit(0.0)
    ).otherwise(
        F.round(((F.col("_r") - 1) * 100).cast("decimal(20,0)") / (F.col("_n") - 1).cast("decimal(19,0)"), 1)
        .cast("double")
    )
    order = [
        F.col("content_type").asc_nulls_first(),
        F.col("imdb_rating").desc_nulls_last(),
        F.col("imdb_id").asc_nulls_last(),
    ]
    out = ranking.row_numbers(ranked.withColumn("rating_percentile", pct), order, "_rn")
    out = ranking.neighbours(out, "_rn", [(1, ["title"], "_lag_"), (-1, ["title"], "_lead_")], same=["content_type"])
    return out.select(
        "imdb_id", "title", "content_type", "year", "genre_primary", _rating().alias("imdb_rating"),
        "votes", "rating_percentile",
        F.col("_lag_title").alias("next_lower_title"), F.col("_lead_title").alias("next_higher_title"),
    )


def cumulative_titles_by_year(titles: DataFrame) -> DataFrame:
    per_year = titles.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("titles_that_year")
    )
    running = Window.orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_year.withColumn("cumulative_titles", F.sum("titles_that_year").over(running))
    total = _grand_total("titles_that_year")
    return out.withColumn("cumulative_pct", exact_pct(F.col("cumulative_titles"), total)).orderBy("year")


def genre_era_change(titles: DataFrame, chronological: bool = False) -> DataFrame:
    """Mean rating per known primary genre and era, with the change from the previous era.

    Eras are ordered as text by default, so 'Pre-1990' comes last; ``chronological`` puts it first.
    """
    known = titles.where(_known("genre_primary") & _known("era"))
    g = known.groupBy(store_key("genre_primary").alias("_g"), store_key("era").alias("_e")).agg(
        F.min("genre_primary").alias("genre"),
        F.min("era").alias("era"),
        exact_mean(F.col("imdb_rating"), 2).cast("decimal(17,2)").alias("_avg"),
        F.count(F.lit(1)).alias("title_count"),
    )
    era_order = F.col("era")
    if chronological:
        era_order = F.when(F.col("era") == "Pre-1990", F.lit("0")).otherwise(F.col("era"))
    w = Window.partitionBy("_g").orderBy(era_order)
    prev = F.lag("_avg").over(w)
    return g.select(
        "genre", "era", F.col("_avg").cast("double").alias("avg_rating"), "title_count",
        prev.cast("double").alias("prev_era_avg"),
        F.round(F.col("_avg") - prev, 2).cast("double").alias("era_rating_change"),
    ).orderBy("genre", "era")


def top_title_per_genre(titles: DataFrame) -> DataFrame:
    """Every title whose score equals the best score of its known primary genre (ties kept).

    Spark filters ranks per task before it shuffles, so only each task's best titles travel.
    """
    known = titles.where(_known("genre_primary") & F.col("vote_weighted_score").isNotNull())
    best = Window.partitionBy("_g").orderBy(F.desc("vote_weighted_score"))
    top = known.withColumn("_g", store_key("genre_primary")).withColumn("_r", F.rank().over(best)).where("_r = 1")
    return top.select(
        "imdb_id", F.col("genre_primary").alias("genre"), "title", "year", _rating().alias("imdb_rating"),
        F.col("vote_weighted_score").cast("double").alias("vote_weighted_score"), "content_type",
    ).orderBy(F.desc("vote_weighted_score"), "imdb_id")


def rating_vs_previous(titles: DataFrame) -> DataFrame:
    dated = titles.where(F.col("year").isNotNull()).select("imdb_id", "year", "title", "imdb_rating")
    order = [F.col("year").asc(), F.col("imdb_rating").desc_nulls_last(), F.col("imdb_id").asc_nulls_last()]
    out = ranking.row_numbers(dated, order, "_rn")
    out = ranking.neighbour(out, "_rn", 1, ["title", "imdb_rating"], "prev_")
    diff = F.round(F.col("imdb_rating").cast("decimal(10,3)") - F.col("prev_imdb_rating").cast("decimal(10,3)"), 2)
    return out.select(
        "imdb_id", "year", "title", _rating().alias("imdb_rating"), "prev_title",
        _rating("prev_imdb_rating").alias("prev_rating"), diff.cast("double").alias("diff_from_prev"), "_rn",
    ).orderBy("_rn").drop("_rn")


def hidden_gems(titles: DataFrame, min_rating: float = 8.5, k: int = 10) -> DataFrame:
    """The ``k`` least-voted titles rated ``min_rating`` or more (ties by imdb_id)."""
    return (
        titles.where(F.col("imdb_rating") >= F.lit(min_rating))
        .orderBy(F.asc("votes"), F.asc("imdb_id"))
        .limit(k)
        .select(
            "imdb_id", "title", "year", "genre_primary", _rating().alias("imdb_rating"), "votes",
            F.col("vote_weighted_score").cast("double").alias("vote_weighted_score"), "content_type",
        )
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (tbl, rows) row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tbl"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

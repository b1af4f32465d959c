"""Edge cases of the operators on small hand-built rows (all rows are made up for the tests)."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators import cleaning, external, features, joins, quantiles, ranking, reports, tags
from reelhouse.operators.scalar import attach_row
from reelhouse.plans import jobs


def col_values(df, col):
    return [r[col] for r in df.collect()]


def test_dedupe_is_exact_before_trimming(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "tt1", "A", 2000, "movie", t), (2, "tt2", "A ", 2000, "movie", t), (3, "tt3", "A", 2000, "movie", t)]
    df = spark.createDataFrame(rows, "rank int, imdb_id string, title string, year int, content_type string, scraped_at timestamp")
    for c in ["imdb_rating", "votes", "runtime_min", "genres", "certificate", "plot"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    out = cleaning.dedupe_titles(df)
    assert sorted(col_values(out, "imdb_id")) == ["tt1", "tt2"]


def test_median_fill(spark):
    df = spark.createDataFrame([(8.0,), (9.0,), (None,)], "imdb_rating double")
    assert sorted(col_values(cleaning.impute_median(df, "imdb_rating"), "imdb_rating")) == [8.0, 8.5, 9.0]


def test_group_median_keeps_null_group(spark):
    df = spark.createDataFrame(
        [("movie", 100.0), ("movie", None), ("tv_show", None), (None, 30.0), (None, None)],
        "content_type string, runtime_min double",
    )
    out = cleaning.impute_group_median(df, "runtime_min", "content_type").collect()
    got = sorted([(r.content_type or "", r.runtime_min if r.runtime_min is not None else -1) for r in out])
    assert got == [("", -1), ("", 30.0), ("movie", 100.0), ("movie", 100.0), ("tv_show", -1)]


def test_certificate_standard(spark):
    df = spark.createDataFrame([(" u/a ",), ("Not Rated",), ("Approved",), (None,), ("",), ("nr",)], "c string")
    out = col_values(df.select(cleaning.certificate_standard(F.col("c")).alias("s")), "s")
    assert out == ["UA", "Unrated", "APPROVED", "UNKNOWN", "", "Unrated"]


def test_year_features(spark):
    df = spark.createDataFrame([(1989,), (2009,), (2014,), (2015,), (2017,), (2018,), (2020,), (None,)], "year int")
    out = df.select(features.era(F.col("year")).alias("e"), features.is_recent(F.col("year")).alias("r"),
                    features.decade(F.col("year")).alias("d")).collect()
    assert [r.e for r in out] == ["Pre-1990", "2000s", "2010–2014", "2015–2019", "2015–2019", "2015–2019", "2020s", "Unknown"]
    assert [r.r for r in out] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert out[0].d == "1980s" and out[-1].d == "Unknown"


def test_weighted_score(spark):
    df = spark.createDataFrame([(7.0, 10000), (9.3, 0), (8.9, 8)], "r double, v bigint")
    out = col_values(df.select(features.vote_weighted_score(F.col("r"), F.col("v")).alias("s")), "s")
    assert out == [28.0, 0.0, 8.493]


def test_popularity_tiers(spark):
    df = spark.createDataFrame([(1,), (2,), (10,), (20,)], "votes bigint")
    out = features.add_popularity_tier(df).orderBy("votes")
    assert col_values(out, "popularity_tier") == ["Low", "Medium", "High", "High"]
    same = spark.createDataFrame([(5,), (5,), (5,)], "votes bigint")
    assert set(col_values(features.add_popularity_tier(same), "popularity_tier")) == {"High"}


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(7)
    for n in (1, 2, 5, 333, 5000):
        vals = [int(rng.paretovariate(1.2) * 10) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals], "votes bigint")
        got = quantiles.exact_quantiles(df, "votes", ["0.33", "0.66"]).first()
        assert got.n == n
        for p, q in ((0.33, got.q0), (0.66, got.q1)):
            assert abs(float(q) - float(np.quantile(vals, p))) < 1e-6


def test_runtime_bands(spark):
    df = spark.createDataFrame([(59.0,), (60.0,), (90.0,), (90.5,), (120.0,), (121.0,), (None,)], "m double")
    out = col_values(df.select(features.runtime_category(F.col("m")).alias("c")), "c")
    assert out == ["Short (<1h)", "Standard (1–1.5h)", "Standard (1–1.5h)", "Long (1.5–2h)",
                   "Long (1.5–2h)", "Epic (2h+)", "Unknown"]


def test_primary_genre_and_standardize(spark):
    df = spark.createDataFrame(
        [("Epic|Gangster|Drama|Gritty",), ("Musical",), ("drama",), ("Sports Documentary",), ("|Drama",), (None,)],
        "genres string",
    )
    rep = tags.standardize_genres(df, preset="repair")
    imp = tags.standardize_genres(df, preset="import", out="imp")
    assert col_values(rep, "genres_std") == ["Drama|Crime", "Musical", "Unknown", "Sport", "Drama", "Unknown"]
    assert col_values(imp, "imp")[3] == "Documentary"
    assert col_values(features.add_primary_genre(df), "genre_primary") == ["Epic", "Musical", "drama", "Sports Documentary", "", "Unknown"]


def test_whitelist_ignores_case(spark):
    df = spark.createDataFrame([("drama|ACTION|Drama|Gritty",), ("Gritty",), (None,)], "genres string")
    assert col_values(tags.filter_genre_whitelist(df), "genres_filtered") == ["Drama|Action", None, None]


def test_explode_genres(spark):
    df = spark.createDataFrame([("tt1", None), ("tt2", "|"), ("tt3", "Drama|Drama"), ("tt4", "")], "imdb_id string, genres string")
    out = tags.explode_genres(df).groupBy("imdb_id").agg(F.collect_list("genre").alias("g"))
    got = {r.imdb_id: r.g for r in out.collect()}
    assert got == {"tt1": ["Unknown"], "tt3": ["Drama", "Drama"], "tt4": ["Unknown"]}
    imp = spark.createDataFrame([("k1", "Unknown"), ("k2", "Drama")], "imdb_id string, genres string")
    assert col_values(tags.explode_genres(imp, keep_unknown=False), "imdb_id") == ["k2"]


def test_platform_from_filename(spark):
    df = spark.createDataFrame([("hbo_on_prime.csv",), ("NETFLIX.csv",), ("misc.csv",)], "f string")
    assert col_values(df.select(external.platform_from_filename(F.col("f")).alias("p")), "p") == [
        "Amazon Prime Video", "Netflix", "Unknown"]


def test_scored_adapter_filter(spark):
    df = spark.createDataFrame(
        [("a", "x", "SHOW", 2000, None, 90.5, "['drama', 'Crime']", 5.0, None, "n.csv"),
         ("b", "y", "MOVIE", 2000, "R", 90.0, "[]", 4.9, 10.0, "n.csv"),
         ("c", None, "tv show", 2000, " ", 90.0, "[]", None, 10.0, "n.csv")],
        "id string, title string, type string, release_year int, age_certification string, runtime double, "
        "genres string, imdb_score double, imdb_votes double, file_name string",
    )
    out = external.adapt_scored_catalog(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.imdb_id, r.content_type, r.votes, r.runtime_min, r.genres, r.certificate) == (
        "KGL_a", "tv_show", 10000, 90, "Crime", "Unknown")


def test_exclude_known_titles(spark):
    incoming = spark.createDataFrame([(" DUNE ", 2021), ("Arrival", 2016)], "title string, year int")
    known = spark.createDataFrame([("Dune", 1984)], "title string, year int")
    assert col_values(joins.exclude_known_titles(incoming, known), "title") == ["Arrival"]


def test_best_offers(spark):
    from reelhouse.operators.availability import flatten_provider_offers, select_best_offers

    t = dt.datetime(2025, 1, 1)
    body1 = ('{"results": {"IN": {"rent": [{"provider_id": 8}], "flatrate": [{"provider_id": 8}]},'
             ' "US": {"buy": [{"provider_id": 2, "provider_name": "Store"}]}}}')
    body2 = '{"results": {"IN": {"link": "x", "flatrate": []}, "US": {"buy": [{"provider_id": 77}]}}}'
    body3 = '{"results": {"IN": {"flatrate": [{"provider_id": 8}'
    df = spark.createDataFrame([(1, "movie", body1, t), (2, "movie", body2, t), (3, "movie", body3, t)],
                               "external_id long, content_type string, body string, fetched_at timestamp")
    out = {(r.external_id, r.platform): r for r in select_best_offers(flatten_provider_offers(df)).collect()}
    assert set(out) == {(1, "Netflix"), (2, "Provider_77")}
    assert (out[(1, "Netflix")].monetization, out[(1, "Netflix")].region) == ("flatrate", "IN")
    assert out[(2, "Provider_77")].region == "US"


def test_genre_era_change_and_ties(spark):
    df = spark.createDataFrame(
        [("t1", "Drama", "Pre-1990", 8.0, 10.0), ("t2", "Drama", "1990s", 7.0, 12.0), ("t3", "Drama", "1990s", 6.0, 12.0)],
        "imdb_id string, genre_primary string, era string, imdb_rating double, vote_weighted_score double",
    )
    change = {r.era: r for r in reports.genre_era_change(df).collect()}
    assert change["1990s"].prev_era_avg is None
    assert (change["Pre-1990"].prev_era_avg, change["Pre-1990"].era_rating_change) == (6.5, 1.5)
    top = reports.top_title_per_genre(df.withColumn("title", F.col("imdb_id")).withColumn("year", F.lit(2000))
                                      .withColumn("content_type", F.lit("movie")))
    assert sorted(col_values(top, "imdb_id")) == ["t2", "t3"]


def test_certificate_breakdown_skips_unknown(spark):
    df = spark.createDataFrame([("UNKNOWN", 1.0), ("", 2.0), (None, 3.0), ("R", 4.0), ("r", 6.0)],
                               "certificate string, imdb_rating double")
    out = reports.certificate_breakdown(df).collect()
    assert [(r.certificate, r.title_count, r.avg_rating) for r in out] == [("R", 2, 5.0)]


def test_ranking_helpers_match_plain_windows(spark):
    rng = random.Random(3)
    rows = [(f"tt{i:05d}", rng.choice(["movie", "tv_show"]), rng.choice([None, 5.0, 6.5, 7.0, 7.0, 8.1])) for i in range(700)]
    df = spark.createDataFrame(rows, "imdb_id string, content_type string, r double")
    order = [F.col("r").desc_nulls_last(), F.col("imdb_id")]
    mine = ranking.row_numbers(df, order, "_rn")
    mine = ranking.sorted_ranks(mine, F.col("r"), [F.col("imdb_id")], {"rk": F.col("content_type")})
    mine = attach_row(mine, mine.agg(F.count(F.lit(1)).alias("_n"))).withColumn(
        "tile", ranking.ntile(F.col("_rn"), F.col("_n"), 4))
    mine = ranking.neighbour(mine, "_rn", 1, ["imdb_id"], "prev_")
    w = Window.orderBy(*order)
    plain = df.select(
        "imdb_id", F.row_number().over(w).alias("_rn"), F.ntile(4).over(w).alias("tile"),
        F.rank().over(Window.partitionBy("content_type").orderBy(F.col("r").desc_nulls_last())).alias("rk"),
        F.lag("imdb_id").over(w).alias("prev_imdb_id"),
    )
    cols = ["imdb_id", "_rn", "tile", "rk", "prev_imdb_id"]
    assert sorted(mine.select(*cols).collect(), key=repr) == sorted(plain.select(*cols).collect(), key=repr)


@pytest.mark.parametrize("block", [1, 2, 7, 1 << 20])
def test_neighbours_across_blocks_match_lag_and_lead(spark, block):
    rng = random.Random(5)
    rows = [(i + 1, rng.choice(["movie", "tv_show", None]), rng.choice([None, 1.0, 2.5])) for i in range(60)]
    df = spark.createDataFrame(rows, "_rn long, content_type string, r double")
    mine = ranking.neighbours(df, "_rn", [(1, ["r"], "p1_"), (2, ["r"], "p2_"), (-1, ["r"], "n1_")], block=block)
    mine = ranking.neighbours(mine, "_rn", [(2, ["r"], "s2_"), (-3, ["r"], "t3_")], same=["content_type"], block=block)
    w = Window.orderBy("_rn")

    def same_type(col):
        return F.when(col("content_type").eqNullSafe(F.col("content_type")), col("r"))

    plain = df.select(
        "_rn", "content_type", "r",
        F.lag("r", 1).over(w).alias("p1_r"), F.lag("r", 2).over(w).alias("p2_r"),
        F.lead("r", 1).over(w).alias("n1_r"),
        same_type(lambda c: F.lag(c, 2).over(w)).alias("s2_r"),
        same_type(lambda c: F.lead(c, 3).over(w)).alias("t3_r"),
    )
    cols = ["_rn", "content_type", "r", "p1_r", "p2_r", "n1_r", "s2_r", "t3_r"]
    assert mine.count() == len(rows)
    assert sorted(mine.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_clean_titles_results_do_not_depend_on_partitioning(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/title_rows.parquet")
    a = jobs.clean_titles(raw).collect()
    b = jobs.clean_titles(raw.repartition(13)).collect()
    assert sorted(a, key=repr) == sorted(b, key=repr)

"""Ranks from sorted partitions must equal Spark's own windows; all rows are made up."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.operators import ranking, reports


def rows(spark, n: int = 3000):
    """Half of all rows share one value, a tenth have none, and one group is rare."""
    pick = random.Random(1)
    data = [(f"tt{i:05d}", 7.0 if i % 2 else None if i % 10 == 0 else pick.randint(1, 60) / 7,
             pick.choice(["movie", "movie", "tv_show", None]) if i != 77 else "short") for i in range(n)]
    pick.shuffle(data)
    return spark.createDataFrame(data, "imdb_id string, rating double, kind string")


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("partitions", [1, 23])
def test_sorted_ranks_equal_windows_with_half_the_rows_tied(spark, descending, partitions):
    df = rows(spark)
    order = F.col("rating").desc_nulls_last() if descending else F.col("rating").asc_nulls_first()
    got = ranking.sorted_ranks(df, F.col("rating"), [F.col("imdb_id")], {"all": None, "in_kind": F.col("kind")},
                               descending=descending, number="place", partitions=partitions)
    want = df.select("*", F.rank().over(Window.orderBy(order)).alias("all"),
                     F.rank().over(Window.partitionBy("kind").orderBy(order)).alias("in_kind"),
                     F.row_number().over(Window.orderBy(order, "imdb_id")).alias("place"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert ranking.sorted_ranks(df.limit(0), F.col("rating"), [F.col("imdb_id")], {"all": None}).collect() == []


def test_the_best_titles_are_filtered_before_the_shuffle(spark, capsys):
    titles = spark.createDataFrame(
        [("tt1", "Drama", 5.0), ("tt2", "drama", 5.0), ("tt3", "Drama", 4.0), ("tt4", "War", None), ("tt5", "Unknown", 9.0)],
        "imdb_id string, genre_primary string, vote_weighted_score double")
    for name, kind in (("title", "string"), ("content_type", "string"), ("year", "int"), ("imdb_rating", "decimal(3,1)")):
        titles = titles.withColumn(name, F.lit(None).cast(kind))
    top = reports.top_title_per_genre(titles)
    assert [r.imdb_id for r in top.collect()] == ["tt1", "tt2"]
    top.explain()
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "Join" not in plan

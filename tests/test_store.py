"""Stored catalogue, file sink and streaming loads: round trips, reruns and restarts."""

import os

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import catalog, jobs
from reelhouse.session import fresh_path
from reelhouse.sources.csv import read_csv_table, write_csv_table
from reelhouse.sources.store import CatalogStore
from reelhouse.streaming import catalog_stream


def _counts(store):
    return {n: store.read(n).count() for n in ("titles", "platforms", "genre_map", "title_rejects")}


def test_build_catalog_is_idempotent(spark, odd):
    store = CatalogStore(spark, fresh_path(spark, "tests", "store"))
    rows = spark.read.parquet(f"{odd}/title_rows.parquet")
    offers = spark.read.parquet(f"{odd}/offer_rows.parquet")
    titles = catalog.build_catalog(store, rows, offers)
    first = _counts(store)
    ids = titles.groupBy("imdb_id").count().where("count > 1").count()
    assert ids == 0
    assert first["titles"] > 0 and first["platforms"] > 0 and first["genre_map"] > 0
    catalog.build_catalog(store, rows, offers)
    assert _counts(store) == first


def test_insert_if_absent_keeps_stored_rows(spark):
    store = CatalogStore(spark, fresh_path(spark, "tests", "insert"))
    store.create_tables_if_absent()
    cols = [f.name for f in schemas.STORED_TITLES.fields]

    def batch(rows):
        df = spark.createDataFrame(rows, "imdb_id string, title string, content_type string, rank int")
        for c in cols:
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(schemas.STORED_TITLES[c].dataType))
        return df.select(*cols)

    catalog.insert_if_absent(store, "titles", batch([("tt1", "Old", "movie", 1)]), "imdb_id", catalog.films_first_order())
    catalog.insert_if_absent(
        store, "titles",
        batch([("tt1", "New", "movie", 1), ("tt2", "Show", "tv_show", 1), ("tt2", "Film", "movie", 9), ("", "Blank", "movie", 3)]),
        "imdb_id", catalog.films_first_order(),
    )
    got = {r.imdb_id: r.title for r in store.read("titles").collect()}
    assert got == {"tt1": "Old", "tt2": "Film", "": "Blank"}


def test_csv_round_trip(spark):
    # Made-up titles with commas, quotes, line breaks and non-ASCII text.
    rows = [("tt1", 'A "quoted", title', "line one\nline two"), ("tt2", "  Señor ", ""), ("tt3", None, "x")]
    df = spark.createDataFrame(rows, "imdb_id string, title string, plot string")
    for f in schemas.CLEAN_TITLES.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df = df.select(*schemas.TITLE_COLUMNS).withColumn("imdb_rating", F.lit(7.25))
    path = fresh_path(spark, "tests", "csv")
    write_csv_table(df, path)
    write_csv_table(df, path)
    back = read_csv_table(spark, path, schemas.CLEAN_TITLES)
    got = sorted((r.imdb_id, r.title, r.plot or "", r.imdb_rating) for r in back.collect())
    assert got == [("tt1", 'A "quoted", title', "line one\nline two", 7.25), ("tt2", "  Señor ", "", 7.25),
                   ("tt3", None, "x", 7.25)]
    missing = read_csv_table(spark, path + "-absent", schemas.CLEAN_TITLES)
    assert missing.count() == 0 and missing.schema == schemas.CLEAN_TITLES


def test_catalog_stream_survives_restart_and_batch_cuts(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/title_rows.parquet")
    folder = fresh_path(spark, "tests", "stream-src")
    ordered = rows.orderBy("scraped_at")
    half = ordered.count() // 2
    # Two loads, the later-scraped rows first, so earlier rows arrive late.
    ordered.orderBy(F.desc("scraped_at")).limit(half).write.parquet(os.path.join(folder, "a"))
    ordered.limit(rows.count() - half).write.parquet(os.path.join(folder, "b"))
    root = fresh_path(spark, "tests", "stream-store")
    store = catalog_stream.catalog_store_for_stream(spark, root)
    catalog_stream.run_catalog_stream(spark, folder + "/a", store, f"{root}/_cp_a")
    catalog_stream.run_catalog_stream(spark, folder + "/b", store, f"{root}/_cp_b")
    again = catalog_stream.run_catalog_stream(spark, folder + "/b", store, f"{root}/_cp_b")
    one_root = fresh_path(spark, "tests", "stream-one")
    one = catalog_stream.catalog_store_for_stream(spark, one_root)
    whole = catalog_stream.run_catalog_stream(spark, f"{sf01}/title_rows.parquet", one, f"{one_root}/_cp")
    key = ["imdb_id", "scraped_at", "rank"]
    assert sorted(again.select(*key).collect(), key=repr) == sorted(whole.select(*key).collect(), key=repr)
    distinct_ids = rows.where("imdb_id is not null and imdb_id != ''").select("imdb_id").distinct().count()
    assert whole.count() == distinct_ids
    earliest = rows.where("imdb_id is not null and imdb_id != ''").groupBy("imdb_id").agg(F.min("scraped_at").alias("m"))
    assert whole.join(earliest, "imdb_id").where("scraped_at != m").count() == 0


def test_cleaning_logs_the_duplicates_it_removes(spark, sf01, caplog):
    rows = spark.read.parquet(f"{sf01}/title_rows.parquet")
    with caplog.at_level("INFO", logger="reelhouse.plans.jobs"):
        kept = jobs.clean_titles(rows).count()
    assert f"removed {rows.count() - kept} duplicate rows" in caplog.text

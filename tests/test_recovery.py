"""Catalogue jobs that were stopped half-way, and jobs that run twice; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import external
from reelhouse.plans import catalog, stores
from reelhouse.session import fresh_path, write_text
from reelhouse.sources.store import CatalogStore
from reelhouse.streaming import catalog_stream


def new_store(spark) -> CatalogStore:
    store = CatalogStore(spark, fresh_path(spark, "tests", "recovery"))
    store.create_tables_if_absent()
    return store


def contents(store: CatalogStore, *names: str) -> list:
    return [sorted(map(repr, store.read(n).drop("created_at", "rejected_at").collect())) for n in names]


def imports(spark):
    rows = [("tm1", "Known", 7.0, "netflix.csv"), ("tm2", "New", 8.0, "netflix.csv"), ("tm2", "New again", 8.0, "hulu.csv"), ("tm3", "Third", 6.0, "x.csv")]
    scored = spark.createDataFrame(rows, "id string, title string, imdb_score double, file_name string")
    for c, kind in (("type", "string"), ("release_year", "int"), ("imdb_votes", "double"), ("runtime", "double"), ("age_certification", "string")):
        scored = scored.withColumn(c, F.lit(None).cast(kind))
    # The file that sorts first breaks the schema, so the other one gives the title.
    scored = scored.withColumn("release_year", F.when(F.col("file_name") == "hulu.csv", 99999)).withColumn("genres", F.lit("['Drama', 'War']"))
    return external.enrich_external(external.adapt_scored_catalog(scored, keep=["file_name"]), keep=["file_name"])


def test_a_stopped_merge_is_completed_by_the_next(spark, monkeypatch):
    known = spark.createDataFrame([(" KNOWN ",)], "title string")
    tables = ("titles", "platforms", "genre_map", "title_rejects")
    whole = new_store(spark)
    catalog.merge_external_catalog(whole, imports(spark), known)
    assert {(r.imdb_id, r.title) for r in whole.read("titles").collect()} == {("KGL_tm2", "New"), ("KGL_tm3", "Third")}
    assert [r.platform for r in whole.read("platforms").collect()] == ["Netflix"]
    assert whole.read("genre_map").count() == 4 and whole.read("title_rejects").count() == 1
    once = contents(whole, *tables)
    catalog.merge_external_catalog(whole, imports(spark), known)
    assert contents(whole, *tables) == once

    append = CatalogStore.append
    for last in ("genre_map", "titles"):
        stopped = new_store(spark)

        def stop(self, name, rows, last=last):
            if name == last:
                raise KeyboardInterrupt
            append(self, name, rows)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(CatalogStore, "append", stop)
            catalog.merge_external_catalog(stopped, imports(spark), known)
        catalog.merge_external_catalog(stopped, imports(spark), known)
        assert contents(stopped, *tables) == once


def test_offers_replaced_twice_are_the_same(spark):
    def offers(*rows):
        df = spark.createDataFrame(rows, "imdb_id string, platform string")
        for f in schemas.STORED_PLATFORMS:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        return df

    store = new_store(spark)
    store.append("platforms", offers(("tt1", "Old"), ("tt1", "Older"), ("tt2", "Kept"), ("tt2", "Kept"), (None, "Nameless")))
    changes = offers(("tt1", "New"), (None, "Fresh"), (None, "Fresh"))
    for _ in range(2):
        catalog.replace_children(store, "platforms", changes)
        got = sorted((r.imdb_id or "", r.platform) for r in store.read("platforms").collect())
        assert got == [("", "Fresh"), ("", "Fresh"), ("", "Nameless"), ("tt1", "New"), ("tt2", "Kept"), ("tt2", "Kept")]


def test_genre_repair_uses_the_last_raw_row(spark):
    store = new_store(spark)
    titles = spark.createDataFrame([("tt1", "A", "old", "old"), ("tt2", "B", "Drama", "Drama")], "imdb_id string, title string, genres string, genre_primary string")
    for f in schemas.STORED_TITLES:
        if f.name not in titles.columns:
            titles = titles.withColumn(f.name, F.lit(None).cast(f.dataType))
    store.replace("titles", titles)
    raw = spark.createDataFrame(
        [("tt1", "Comedy", 1, dt.datetime(2025, 1, 1)), ("tt1", "War|Gritty|Drama", 1, dt.datetime(2025, 1, 2)), ("tt9", "War", 1, None), (None, "War", 1, None)],
        "imdb_id string, genres string, rank int, scraped_at timestamp")
    got = {r.imdb_id: (r.genres, r.genre_primary) for r in catalog.repair_genres(store, raw).collect()}
    assert got == {"tt1": ("War|Drama", "War"), "tt2": ("Drama", "Drama")}
    assert sorted((r.imdb_id, r.genre) for r in store.read("genre_map").collect()) == [("tt1", "Drama"), ("tt1", "War")]


def leave_half_written(spark, path: str) -> None:
    """What a stopped write leaves behind: a folder with files but no mark of success."""
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)


def test_half_written_folders_do_not_block_later_writes(spark, sf01):
    store = new_store(spark)
    leave_half_written(spark, f"{store.root}/titles/0000/_part=1")
    write_text(spark, f"{store.root}/titles/_versions/_000001-0000", '{"parts": 8, "fold')
    store.replace("titles", store.read("titles"))
    assert store.read("titles").collect() == []

    rows = lambda: spark.range(5)
    table = stores.prepared_table(spark, sf01, ["title_rows"], "recovery-test", rows)
    base = table.inputFiles()[0].rsplit("/", 2)[0]
    leave_half_written(spark, f"{base}/0000")
    assert stores.prepared_table(spark, sf01, ["title_rows"], "recovery-test", rows).count() == 5


def test_a_stopped_stream_goes_on_from_its_checkpoint(spark, monkeypatch):
    folder, root = fresh_path(spark, "tests", "source"), fresh_path(spark, "tests", "stream")
    for day in (3, 2, 1):
        row = [(day, f"tt{day}", "A", dt.datetime(2025, 1, day)), (day, "tt0", f"day {day}", dt.datetime(2025, 1, day))]
        df = spark.createDataFrame(row, "rank int, imdb_id string, title string, scraped_at timestamp")
        for f in schemas.TITLE_ROWS:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        df.select(*schemas.TITLE_ROWS.names).coalesce(1).write.mode("append").parquet(folder)
    store = catalog_stream.catalog_store_for_stream(spark, root)
    commit, calls = CatalogStore._commit, []

    def commit_once(self, name, parts, folders):
        calls.append(name)
        if len(calls) == 3:  # the tables' creation, the first batch, then the second one's rows are written
            raise RuntimeError("stopped")
        commit(self, name, parts, folders)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(CatalogStore, "_commit", commit_once)
        catalog_stream.run_catalog_stream(spark, folder, store, f"{root}/_progress")
    got = catalog_stream.run_catalog_stream(spark, folder, store, f"{root}/_progress").collect()
    assert {r.imdb_id: r.title for r in got} == {"tt0": "day 1", "tt1": "A", "tt2": "A", "tt3": "A"}

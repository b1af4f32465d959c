"""Updates rewrite only the parts they touch, copies share files and replaced files go; all rows are made up."""

import pathlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import features, reports
from reelhouse.plans import catalog
from reelhouse.session import fresh_path, remove_staged, stage, staged_within
from reelhouse.sources.store import CatalogStore

ROWS = T.StructType([T.StructField("imdb_id", T.StringType()), T.StructField("n", T.LongType())])


def new_store(spark, rows: int = 1000) -> CatalogStore:
    store = CatalogStore(spark, fresh_path(spark, "tests", "keyed"), {"t": ROWS}, parts=16)
    store.replace("t", spark.range(rows).select(F.concat(F.lit("tt"), "id").alias("imdb_id"), F.lit(0).alias("n")))
    return store


def files(store: CatalogStore, every: bool = False) -> set[str]:
    """Paths of the table's files, or of all files below the store."""
    if every:
        return {str(p) for p in pathlib.Path(store.root).rglob("*.parquet")}
    return {f.replace("file://", "") for f in store.read("t").inputFiles()}


def add(store: CatalogStore, *ids: str | None) -> None:
    batch = store.spark.createDataFrame([(i, 1) for i in ids], ROWS)
    store.update("t", batch, lambda now: now.unionByName(batch).groupBy("imdb_id").agg(F.sum("n").alias("n")))


def test_an_update_rewrites_only_the_parts_of_its_keys(spark):
    store = new_store(spark)
    before = files(store)
    assert len(before) == 16
    add(store, "tt5", "tt6", "new", None)
    after = files(store)
    assert 12 <= len(before & after) < 16 and len(after) == 16
    got = {r.imdb_id: r.n for r in store.read("t").collect()}
    assert len(got) == 1002 and {i for i, n in got.items() if n} == {"tt5", "tt6", "new", None}
    some = store.read("t", spark.createDataFrame([("tt5",)], "imdb_id string"))
    assert 0 < some.count() < 200 and some.where("imdb_id = 'tt5'").count() == 1


def test_rows_for_other_keys_are_refused(spark):
    store = new_store(spark, 10)
    keys = spark.createDataFrame([("tt5",)], "imdb_id string")
    with pytest.raises(ValueError, match="did not name"):
        store.update("t", keys, lambda now: now.unionByName(spark.range(99).select(F.col("id").cast("string").alias("imdb_id"), F.lit(1).alias("n"))))
    assert store.read("t").count() == 10


def test_repeated_updates_keep_disk_use_steady(spark):
    store, sizes = new_store(spark, 200), []
    for _ in range(6):
        held = store.read("t")
        add(store, *[f"tt{i}" for i in range(200)])
        store.remove_replaced()
        assert held.count() == 200  # a reader of the version before is not cut off
        sizes.append(len(files(store, every=True)))
    assert sizes[1:] == sizes[1:2] * 5 and sizes[-1] <= 32
    assert store.read("t").agg(F.min("n"), F.max("n")).first() == (6, 6)


def test_a_copy_shares_files_until_it_changes(spark):
    store = new_store(spark, 50)
    copy = CatalogStore(spark, fresh_path(spark, "tests", "copy"), {"t": ROWS})
    store.copy_into(copy)
    assert files(copy) == files(store) and not files(copy, every=True)
    for _ in range(3):
        store.replace("t", store.read("t").limit(5))
        store.remove_replaced(keep=1)
    add(copy, "tt7")
    copy.remove_replaced(keep=1)
    assert (store.read("t").count(), copy.read("t").count()) == (5, 50)


def test_staged_results_are_removed_after_their_block(spark):
    outer = stage(spark.range(3), "outer")
    with staged_within(spark):
        inner = stage(spark.range(4), "inner").inputFiles()[0].replace("file://", "")
        assert pathlib.Path(inner).exists()
    assert not pathlib.Path(inner).exists() and outer.count() == 3
    remove_staged(spark)
    assert not pathlib.Path(outer.inputFiles()[0].replace("file://", "")).exists()


def test_summaries_read_only_new_folders(spark):
    store, read = new_store(spark, 100), []

    def count(rows):
        read.append(rows.count())
        return rows.groupBy("_unit").agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("n"))

    def total(of: CatalogStore) -> tuple:
        return tuple(of.summary("t", "count", count).agg(F.sum("rows"), F.sum("n")).first())

    assert total(store) == total(store) == (100, 0) and read == [100]
    copy = CatalogStore(spark, fresh_path(spark, "tests", "copy"), {"t": ROWS})
    store.copy_into(copy)
    copy.append("t", spark.createDataFrame([("new", 5)], ROWS))
    assert total(copy) == (101, 5) and read == [100, 1]
    add(copy, "tt1")
    assert total(copy) == (101, 6) and read[2] < 60
    assert total(store) == (100, 0) and len(read) == 3
    copy.replace("t", copy.read("t").limit(0))
    assert total(copy) == (None, None)


def test_reports_from_partial_sums_equal_those_of_all_rows(spark, odd):
    rows, offers = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("title_rows", "offer_rows"))
    store = CatalogStore(spark, fresh_path(spark, "tests", "sums"))
    second = F.crc32(F.coalesce("title", F.lit(""))) % 3 == 0
    for part in (~second, second):  # two loads, with the reports asked for in between
        catalog.build_catalog(store, rows.where(part), offers.where(part))
        kpis, genres = catalog.platform_parts(store), catalog.genre_parts(store)
        assert sorted(reports.platform_comparison_from_parts(kpis).collect()) == sorted(reports.platform_comparison(store.read("platforms")).collect())
        assert sorted(reports.genre_performance_from_parts(genres).collect()) == sorted(reports.genre_performance(store.read("genre_map")).collect())
        tiers = catalog.tiers_over_catalog(store)
        whole = features.add_popularity_tier(store.read("titles"))
        assert sorted(map(repr, tiers.select("imdb_id", "popularity_tier").collect())) == sorted(
            map(repr, whole.select("imdb_id", "popularity_tier").collect()))
    assert tiers.where("batch_tier != popularity_tier").count() > 0

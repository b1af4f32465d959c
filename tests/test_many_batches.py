"""Loads that arrive in many small batches write a few times their own size; all rows are made up."""

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.session import fresh_path
from reelhouse.sources.store import CatalogStore
from reelhouse.streaming import catalog_stream, provider_stream

BATCHES, ROWS = 12, 3000


@pytest.fixture
def written(monkeypatch) -> list[int]:
    """The rows of every write to a stored table."""
    write, rows = CatalogStore._write, []

    def counted(self, name, df, parts):
        found = write(self, name, df, parts)
        rows.append(self._read(name, found).count())
        return found

    monkeypatch.setattr(CatalogStore, "_write", counted)
    return rows


def batch(spark, n: int):
    """Rows with ids of their own, and one row of a title that every batch holds."""
    ids = spark.range(n * ROWS + 1, (n + 1) * ROWS + 1, numPartitions=1).withColumn("id", F.when(F.col("id") % ROWS != 0, F.col("id")).otherwise(0))
    return ids.select("id", F.timestamp_seconds(F.lit(1_000_000 + n * 5 % BATCHES)).alias("at"), F.sha2(F.concat_ws("-", "id", F.lit(n)), 256).alias("name"))


def test_title_batches_do_not_rewrite_the_table(spark, written):
    root = fresh_path(spark, "tests", "titles")
    store = catalog_stream.catalog_store_for_stream(spark, root)
    store.parts = 1
    store.create_tables_if_absent()
    for n in range(BATCHES):
        rows = batch(spark, n).select(F.concat(F.lit("tt"), "id").alias("imdb_id"), F.col("name").alias("title"), F.col("at").alias("scraped_at"))
        catalog_stream.merge_batch(store, rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.TITLE_ROWS if f.name not in rows.columns]))
    table = store.read(catalog_stream.TABLE)
    assert table.count() == table.select("imdb_id").distinct().count() == BATCHES * (ROWS - 1) + 1
    assert table.where("imdb_id = 'tt0'").first().title == batch(spark, 0).where("id = 0").first().name
    assert sum(written) < 3 * BATCHES * ROWS


def test_response_batches_do_not_rewrite_the_table(spark, written):
    store = provider_stream.provider_store(spark, fresh_path(spark, "tests", "offers"))
    store.parts = 1
    store.create_tables_if_absent()
    for n in range(BATCHES):
        body = F.format_string('{"results": {"IN": {"flatrate": [{"provider_id": -1, "provider_name": "%s"}]}}}', "name")
        rows = batch(spark, n).select(F.col("id").alias("external_id"), F.lit("movie").alias("content_type"), body.alias("body"), F.col("at").alias("fetched_at"))
        provider_stream.merge_batch(store, rows)
    offers = provider_stream.current_offers(store)
    last = next(n for n in range(BATCHES) if n * 5 % BATCHES == BATCHES - 1)
    assert offers.count() == BATCHES * (ROWS - 1) + 1
    assert offers.where("external_id = 0").first().platform == batch(spark, last).where("id = 0").first().name
    assert sum(written) < 3 * BATCHES * ROWS

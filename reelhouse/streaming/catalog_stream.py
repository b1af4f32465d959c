"""Upserting scraped title rows that arrive as a late, out-of-order stream.

The stream is read with Structured Streaming; each micro-batch is merged into a stored table by
imdb_id in ``foreachBatch``. For every id the stored row is the earliest scraped (then lowest
rank), so a late row with an earlier scrape time replaces the stored one. The merge is a pure
function of (stored rows, batch rows), so replaying a batch after a failure gives the same table,
and progress lives in the stream checkpoint: a stopped load resumes without losing or repeating
rows, and the final table does not depend on where batches were cut. A batch writes its own rows, not
the table's, so a load of many small files costs no more than its input (see ``CatalogStore.merge``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions.genres import primary_genre
from reelhouse.functions.text import utrim
from reelhouse.operators import cleaning, features
from reelhouse.session import stream_source
from reelhouse.sources.store import CatalogStore

STREAM_TITLES = T.StructType([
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
    T.StructField("rank", T.IntegerType()),
    T.StructField("scraped_at", T.TimestampType()),
])
TABLE = "stream_titles"


def row_level_titles(rows: DataFrame) -> DataFrame:
    """Values that need no whole-table statistics: no median fill and no popularity tier."""
    year = F.col("year")
    votes = F.coalesce(F.col("votes"), F.lit(0)).cast("bigint")
    return rows.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")).select(
        "imdb_id", utrim(F.col("title")).alias("title"), "content_type", "year",
        features.decade(year).alias("decade"), features.era(year).alias("era"),
        features.is_recent(year).alias("is_recent"), "imdb_rating", votes.alias("votes"),
        features.vote_weighted_score(F.col("imdb_rating"), votes).alias("vote_weighted_score"),
        F.lit(None).cast("string").alias("popularity_tier"), "runtime_min",
        features.runtime_category(F.col("runtime_min")).alias("runtime_category"), "genres",
        primary_genre(F.col("genres")).alias("genre_primary"),
        cleaning.certificate_standard(F.col("certificate")).alias("certificate"), "rank", "scraped_at",
    )


def _earliest(df: DataFrame) -> DataFrame:
    return cleaning.dedupe_keep_first(df, ["imdb_id"], [F.col("scraped_at"), F.col("rank")])


def merge_batch(store: CatalogStore, batch: DataFrame) -> None:
    """Merge one micro-batch of raw title rows into the stored table by imdb_id."""
    store.merge(TABLE, row_level_titles(batch))
    store.remove_replaced()


def run_catalog_stream(
    spark: SparkSession, source: str, store: CatalogStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Read ``source`` (Parquet title rows) as a stream until caught up; return the stored table."""
    store.create_tables_if_absent()
    stream = (
        spark.readStream.schema(schemas.TITLE_ROWS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_source(spark, source))
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, _epoch: merge_batch(store, df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(TABLE)


def catalog_store_for_stream(spark: SparkSession, root: str) -> CatalogStore:
    return CatalogStore(spark, root, {TABLE: STREAM_TITLES}, current={TABLE: _earliest})

"""Current best offers per external title from provider responses arriving as a stream.

Per key (external_id, content_type) the current response is the one with the latest fetched_at
(equal times break on the larger body), however late it arrives. The stored table, on shared storage
next to the stream checkpoint, has one row per key: its current response and the best offers in it.
Each micro-batch works out the offers of its own responses and merges them into that table, so every
response is parsed once and a batch writes no more than it brings (see ``CatalogStore.merge``).
Replaying a batch gives the same table, so a restarted stream ends with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import availability
from reelhouse.session import stream_source
from reelhouse.sources.store import CatalogStore

RESPONSES = T.StructType([
    T.StructField("external_id", T.LongType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
OFFER = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("provider_id", T.LongType()),
    T.StructField("monetization", T.StringType()),
    T.StructField("presentation", T.StringType()),
    T.StructField("region", T.StringType()),
])
KEY = ["external_id", "content_type"]
TABLE = "current_offers"


def _latest(rows: DataFrame) -> DataFrame:
    return availability.latest_by(rows, KEY, ["body", "fetched_at", "offers"])


def provider_store(spark: SparkSession, root: str) -> CatalogStore:
    table = T.StructType([*RESPONSES, T.StructField("offers", T.ArrayType(OFFER))])
    return CatalogStore(spark, root, {TABLE: table}, key=KEY, current={TABLE: _latest})


def with_best_offers(responses: DataFrame) -> DataFrame:
    """Responses, one per title, with the list of their best offers; null where a response has none."""
    best = availability.select_best_offers(availability.flatten_provider_offers(responses))
    offers = best.groupBy(*KEY).agg(F.collect_list(F.struct(*OFFER.names)).alias("offers"))
    return responses.join(offers, KEY, "left")


def merge_batch(store: CatalogStore, batch: DataFrame) -> None:
    """Merge the newest responses of one micro-batch, with their offers, into the stored table."""
    store.merge(TABLE, with_best_offers(availability.select_latest_responses(batch)))
    store.remove_replaced()


def current_offers(store: CatalogStore) -> DataFrame:
    """One row per title and platform, from each title's current response alone."""
    offers = store.read(TABLE).select(*KEY, "fetched_at", F.inline("offers"))
    return offers.select(*KEY, *OFFER.names, "fetched_at")


def run_provider_stream(
    spark: SparkSession, source: str, store: CatalogStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Read ``source`` (Parquet provider responses) as a stream until caught up; return offers."""
    store.create_tables_if_absent()
    stream = (
        spark.readStream.schema(RESPONSES)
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
    return current_offers(store)

"""Availability from stored search and watch-provider responses.

Responses are JSON text. They are parsed with ``try_parse_json`` so a cut-off or invalid body
reads as no response at all, never as a partial one. Picking the newest response per key and the
best offer per platform are aggregations with ``max_by`` / ``min_by``, which combine on the map
side, so a title fetched very many times stays cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import taxonomy

_ENTRY = "struct<provider_id:bigint,provider_name:string>"


def _results_type(kinds: Sequence[str]) -> str:
    lists = ",".join(f"{k}:array<{_ENTRY}>" for k in kinds)
    return f"map<string,struct<{lists}>>"


def search_kind(content_type: Column) -> Column:
    """Search space of a title: 'tv' for shows, 'movie' otherwise."""
    return F.when(content_type == "tv_show", F.lit("tv")).otherwise(F.lit("movie"))


def latest_by(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the latest fetched_at; equal times break on the larger body."""
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct("fetched_at", "body")).alias("_v")
    )
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in value_cols])


def select_latest_responses(responses: DataFrame) -> DataFrame:
    """The newest stored provider response per (external_id, content_type); bodies unparsed."""
    return latest_by(responses, ["external_id", "content_type"], ["body", "fetched_at"])


def resolve_external_ids(titles: DataFrame, searches: DataFrame) -> DataFrame:
    """Each title row's external id: the first hit of its newest stored search, else null.

    The search matches on exact title, equal year (null equals null) and the title's search
    space. Empty results and empty or invalid bodies give null.
    """
    newest = latest_by(searches, ["title", "year", "content_type"], ["body", "fetched_at"])
    hits = newest.select(
        F.col("title").alias("_st"), F.col("year").alias("_sy"), F.col("content_type").alias("_sk"),
        F.try_variant_get(F.try_parse_json(F.col("body")), "$.results[0].id", "bigint").alias("external_id"),
    )
    keyed = titles.withColumn("_kind", search_kind(F.col("content_type")))
    cond = (
        (keyed["title"] == hits["_st"])
        & keyed["year"].eqNullSafe(hits["_sy"])
        & (keyed["_kind"] == hits["_sk"])
    )
    return keyed.join(hits, cond, "left").drop("_st", "_sy", "_sk")


def flatten_provider_offers(
    responses: DataFrame, kinds: Sequence[str] = taxonomy.MONETIZATION_ORDER,
    providers: dict[int, str] = taxonomy.PROVIDER_NAMES,
) -> DataFrame:
    """One row per provider entry of each monetization list of every region of each response."""
    parsed = responses.select(
        "external_id", "content_type", "fetched_at",
        F.try_variant_get(F.try_parse_json(F.col("body")), "$.results", _results_type(kinds)).alias("_r"),
    )
    regions = parsed.select("external_id", "content_type", "fetched_at", F.explode("_r").alias("region", "_lists"))
    per_kind = F.array(*[
        F.struct(F.lit(k).alias("monetization"), F.col("_lists")[k].alias("entries")) for k in kinds
    ])
    kinds_rows = regions.select("external_id", "content_type", "fetched_at", "region", F.explode(per_kind).alias("_k"))
    entries = kinds_rows.select(
        "external_id", "content_type", "fetched_at", "region", F.col("_k.monetization").alias("monetization"),
        F.posexplode(F.col("_k.entries")).alias("pos", "_e"),
    )
    lookup = F.create_map(*[x for k, v in providers.items() for x in (F.lit(k).cast("bigint"), F.lit(v))])
    pid = F.col("_e.provider_id")
    platform = F.coalesce(
        F.try_element_at(lookup, pid), F.col("_e.provider_name"),
        F.concat(F.lit("Provider_"), F.coalesce(pid.cast("string"), F.lit("None"))),
    )
    return entries.select(
        "external_id", "content_type", "fetched_at", "region", "monetization",
        F.col("pos").cast("int").alias("pos"), pid.alias("provider_id"), platform.alias("platform"),
        F.lit("hd").alias("presentation"),
    )


def select_best_offers(
    offers: DataFrame, regions: Sequence[str] = taxonomy.OFFER_REGIONS,
    kinds: Sequence[str] = taxonomy.MONETIZATION_ORDER,
) -> DataFrame:
    """Per response: the first region with any offer, then one offer per platform name.

    The kept offer is the one whose monetization comes first in ``kinds``, then lowest pos.
    """
    key = ["external_id", "content_type", "fetched_at"]
    region_rank = F.create_map(*[x for i, r in enumerate(regions) for x in (F.lit(r), F.lit(i))])
    kind_rank = F.create_map(*[x for i, k in enumerate(kinds) for x in (F.lit(k), F.lit(i))])
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    ranked = offers.where(has_key).withColumn("_rr", F.try_element_at(region_rank, F.col("region")))
    ranked = ranked.where(F.col("_rr").isNotNull())
    # Each platform's best offer, region first: if the platform is offered in the response's
    # best region, this is its best offer there. Repeats of a response collapse on the map side.
    order = F.struct("_rr", F.try_element_at(kind_rank, F.col("monetization")), F.col("pos"))
    per_platform = ranked.groupBy(*key, "platform").agg(
        F.min_by(F.struct("provider_id", "monetization", "presentation", "region", "_rr"), order).alias("_o")
    )
    # At most one row per platform of a response, so this window stays small per key.
    best_region = F.min("_o._rr").over(Window.partitionBy(*key))
    picked = per_platform.withColumn("_best", best_region).where(F.col("_o._rr") == F.col("_best"))
    return picked.select(
        *key, "platform", "_o.provider_id", "_o.monetization", "_o.presentation", "_o.region"
    )


def build_availability(titles: DataFrame, searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Offer rows per title row, or one 'Not Available' row when it has no match or no offer.

    A title's offers come only from its own search space, so a film and a show sharing an
    external id never mix. Columns are the raw offer columns plus external_id and has_offer.
    """
    ids = resolve_external_ids(titles.select("title", "imdb_id", "content_type", "year"), searches)
    newest = select_latest_responses(responses)
    best = select_best_offers(flatten_provider_offers(newest)).select(
        F.col("external_id").alias("_eid"), F.col("content_type").alias("_ek"),
        "platform", "monetization", "presentation", "region",
    )
    joined = ids.join(best, (ids["external_id"] == best["_eid"]) & (ids["_kind"] == best["_ek"]), "left")
    has = F.col("platform").isNotNull()
    na = F.lit(taxonomy.NOT_AVAILABLE)
    return joined.select(
        "title", "imdb_id", "content_type",
        F.when(has, F.col("platform")).otherwise(na).alias("platform"),
        F.when(has, F.col("platform")).otherwise(na).alias("platform_group"),
        F.when(has, F.col("monetization")).otherwise(F.lit("")).alias("monetization"),
        F.when(has, F.col("presentation")).otherwise(F.lit("")).alias("presentation"),
        F.when(has, F.col("region")).otherwise(F.lit("")).alias("region"),
        "external_id", has.alias("has_offer"),
    )


def offers_from_responses(titles: DataFrame, searches: DataFrame, responses: DataFrame) -> DataFrame:
    """Raw availability rows for title rows, as the offer scraper would have written them."""
    return build_availability(titles, searches, responses).drop("external_id", "has_offer")

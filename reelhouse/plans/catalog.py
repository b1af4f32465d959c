"""Building and maintaining the stored catalogue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.numbers import exact_mean
from reelhouse.functions.text import store_key
from reelhouse.operators import cleaning, conform, features, joins, quantiles, reports
from reelhouse.operators.scalar import attach_row
from reelhouse.plans import jobs
from reelhouse.session import stage
from reelhouse.sources.store import CatalogStore

log = logging.getLogger(__name__)


def films_first_order(df: DataFrame | None = None) -> list[Column]:
    """Among rows sharing an id: films before shows, then lowest rank.

    Rows still tied are broken on ``row_order`` if ``df`` carries one, then on their remaining values
    (nulls first), so reruns agree.
    """
    rest = [c for c in ("row_order",) if df is not None and c in df.columns] + ["title", "year", "imdb_rating", "votes", "runtime_min", "genres", "certificate", "plot"]
    return [F.col("content_type") != F.lit("movie"), F.col("rank"), *[F.col(c) for c in rest]]


def data_quality_report(titles: DataFrame, platforms: DataFrame, genre_map: DataFrame) -> DataFrame:
    """One row summarising size and gaps of cleaned titles, offers and genre rows."""
    t = titles.agg(
        F.count(F.lit(1)).alias("total_titles"),
        F.count_if(F.col("content_type") == "movie").alias("movies"),
        F.count_if(F.col("content_type") == "tv_show").alias("tv_shows"),
        F.count_if(F.col("imdb_rating").isNull()).alias("missing_rating"),
        F.count_if(F.col("runtime_min").isNull()).alias("missing_runtime"),
        F.count_if(F.col("genres").isNull()).alias("missing_genres"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        exact_mean(F.col("imdb_rating"), 2).alias("avg_rating"),
    )
    p = platforms.agg(F.count(F.lit(1)).alias("platform_rows"))
    g = genre_map.agg(
        F.count(F.lit(1)).alias("genre_rows"), F.count_distinct("genre").alias("distinct_genres")
    )
    return attach_row(attach_row(t, p), g)


def insert_if_absent(
    store: CatalogStore, name: str, batch: DataFrame, key: str, order: Sequence[Column]
) -> None:
    """Insert batch rows whose ``key`` is not stored yet; a stored row always wins.

    Among batch rows sharing a key the first by ``order`` is inserted. Keys compare exactly.
    """
    first = cleaning.dedupe_keep_first(batch, [key], order)
    stored = joins.possible_matches(store.read(name).select(key), batch, key)
    store.append(name, first.join(stored, on=key, how="left_anti"))


def append_new_children(store: CatalogStore, name: str, rows: DataFrame, key: str = "imdb_id") -> None:
    """Append child rows whose key (null-safe) is not in the child table yet.

    Child tables have no natural key, so re-running a load would double them; skipping ids that
    already have rows keeps the load idempotent. Rows of ids without a stored title are kept.
    """
    stored = store.read(name).select(F.col(key).alias("_k")).distinct()
    fresh = rows.join(stored, rows[key].eqNullSafe(stored["_k"]), "left_anti")
    store.append(name, fresh)


def _not_stored(rows: DataFrame, stored: DataFrame, written: str) -> DataFrame:
    """The rows that ``stored`` lacks, comparing all values but the time they were ``written``."""
    values = [c for c in rows.columns if c != written]
    known = stored.select(*[F.col(c).alias(f"_{c}") for c in values])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values])
    return rows.join(known, same, "left_anti")


def append_rejects(store: CatalogStore, rejects: DataFrame) -> None:
    """Append rejected title rows not already recorded (compared on all their values)."""
    store.append("title_rejects", _not_stored(rejects, store.read("title_rejects"), "rejected_at"))


def load_catalog(
    store: CatalogStore,
    titles: DataFrame,
    platforms: DataFrame,
    genre_map: DataFrame,
    title_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Store cleaned titles with their offers and genre rows; returns the stored titles.

    Titles take storage form; rows breaking the schema go to ``title_rejects``. One title per
    imdb_id is inserted (stored rows win). Child rows of ids already present are skipped.
    """
    store.create_tables_if_absent()
    passing, rejects = conform.conform_titles(titles)
    insert_if_absent(store, "titles", passing, "imdb_id", title_order or films_first_order(passing))
    append_new_children(store, "platforms", conform.platforms_storage_form(platforms))
    append_new_children(store, "genre_map", conform.genre_map_storage_form(genre_map))
    append_rejects(store, rejects)
    return store.read("titles")


def build_catalog(store: CatalogStore, title_rows: DataFrame, offer_rows: DataFrame) -> DataFrame:
    """Build the catalogue from scraped title rows and offers into ``store``.

    Cleaned titles and cleaned offers feed several outputs, so each is written once and
    read back. Logs the rows removed as duplicates and the data-quality report. Running it again
    on the same inputs and store adds no rows. Returns the stored titles table.
    """
    titles = stage(jobs.clean_titles(title_rows), "clean_titles")
    # The offers joined to their titles feed the platforms table and the report.
    platforms = stage(jobs.clean_platforms(offer_rows, titles), "clean_platforms")
    genre_map = jobs.genre_map_rows(titles)
    stored = load_catalog(store, titles, platforms, genre_map)
    report = data_quality_report(titles, platforms, genre_map).first()
    log.info("data quality report: %s", report.asDict() if report else None)
    return stored


def merge_external_catalog(store: CatalogStore, incoming: DataFrame, known_titles: DataFrame) -> DataFrame:
    """Merge enriched import rows (with ``file_name``) into the stored catalogue.

    Imports whose trimmed, lower-cased title is already known are skipped, and rows breaking the
    schema go to ``title_rejects``. Of the rest each imdb_id not yet stored is inserted once (the
    row from the file name that sorts first wins), in storage form; its platform row and genre rows are appended before that. A merge that was stopped
    is completed by running it again, and running it once more adds nothing.
    """
    from reelhouse.operators import external
    from reelhouse.operators.conform import (
        conform_titles, genre_map_storage_form, platforms_storage_form, title_reject_reason,
    )

    store.create_tables_if_absent()
    fresh = joins.exclude_known_titles(incoming, known_titles)
    fresh = stage(fresh.withColumn("_reason", title_reject_reason(fresh)), "merge_imports")
    stored = store.read("titles")
    first = cleaning.dedupe_keep_first(
        fresh.where("_reason is null").join(stored.select("imdb_id"), "imdb_id", "left_anti"),
        ["imdb_id"], [F.col("file_name"), *[F.col(c) for c in ("title", "year", "votes", "genres", "platform")]])
    # The chosen imports feed three writes. Titles come last: they mark an import as merged.
    inserted = stage(first, "merge_inserted")
    append_new_children(store, "platforms", platforms_storage_form(
        external.derive_platform_rows(inserted).withColumn("presentation", F.lit(None).cast("string"))))
    append_new_children(store, "genre_map", genre_map_storage_form(external.import_genre_rows(inserted)))
    append_rejects(store, conform_titles(fresh.where("_reason is not null"))[1])
    store.append("titles", conform_titles(inserted)[0])
    return store.read("titles")


def add_exported_offers(store: CatalogStore, exports: DataFrame) -> DataFrame:
    """Store the platforms that export rows name for titles of the catalogue; returns the added rows.

    An export row describes the only stored title of its type, year and name (trimmed, ignoring case); with
    several such titles, or none, it adds nothing. Offers that the title already has, with the platform's
    name in any case, are left as they are, so running the job again adds nothing.
    """
    titles = store.read("titles").where(F.col("imdb_id") != "")
    same = ["content_type", "year", "_name"]
    named = titles.withColumn("_name", joins.name_key(F.col("title"))).groupBy(*same).agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct(*titles.columns)).alias("_t")).where("_n = 1")
    wanted = exports.where(F.col("platform") != "Unknown").select(
        "content_type", "year", joins.name_key(F.col("title")).alias("_name"), "platform").distinct()
    found = wanted.join(named, same).select("_t.*", "platform")
    known = store.read("platforms").select("imdb_id", store_key("platform").alias("_key")).distinct()
    new = found.withColumn("_key", store_key("platform")).join(known, ["imdb_id", "_key"], "left_anti").drop("_key")
    rows = stage(conform.platforms_storage_form(new.withColumns({
        "platform_group": F.col("platform"), "monetization": F.lit("flatrate"), "presentation": F.lit(None).cast("string")})),
        "exported_offers")
    store.update("platforms", rows, lambda present: present.unionByName(rows))
    return rows


def platform_parts(store: CatalogStore) -> DataFrame:
    """Partial sums behind the platform reports; only rows stored since the last call are read."""
    return store.summary("platforms", "platform_kpis", lambda rows: reports.platform_parts(rows, ["_unit"]))


def genre_parts(store: CatalogStore) -> DataFrame:
    """Partial sums behind the genre reports; only rows stored since the last call are read."""
    return store.summary("genre_map", "genre_performance", lambda rows: reports.genre_parts(rows, ["_unit"]))


def tiers_over_catalog(store: CatalogStore) -> DataFrame:
    """All stored titles with their popularity tier among each other, beside the tier of their own batch.

    Titles are tiered within the batch that brought them, so a merged catalogue mixes several scales. This
    puts them on one. The cuts are exact quantiles of the stored counts per number of votes, to which each
    batch has added its own, so earlier titles are not counted again.
    """
    counts = store.summary("titles", "votes", lambda rows: rows.groupBy("_unit", "votes").agg(F.count(F.lit(1)).alias("titles")))
    cuts = quantiles.exact_quantiles(counts, "votes", names=["q33", "q66"], times="titles")
    titles = store.read("titles").select(
        "imdb_id", "title", "votes", F.col("popularity_tier").alias("batch_tier"))
    return features.tier_by_cuts(titles, cuts)


def repair_genres(store: CatalogStore, title_rows: DataFrame) -> DataFrame:
    """Re-standardize raw scraped genres and write them into the stored titles.

    For each stored title with raw rows (non-empty imdb_id) the last raw row (latest scraped_at,
    then highest rank) gives the new genres and primary genre; ids not stored are never inserted.
    The genre rows of repaired ids are rebuilt from the updated titles and their platform rows
    get the new primary genre. Only the parts of the tables that hold raw rows' ids are rewritten, and a
    repair that was stopped is completed by running it again.
    """
    from reelhouse.functions.genres import primary_of_standard
    from reelhouse.operators import tags
    from reelhouse.operators.conform import genre_map_storage_form

    standard = tags.standardize_genres(
        title_rows.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")), preset="repair"
    ).select(
        "imdb_id", F.col("genres_std").alias("genres"),
        primary_of_standard(F.col("genres_std")).alias("genre_primary"), "scraped_at", "rank",
    )
    changes, order = stage(standard, "genre_changes"), [F.col("scraped_at"), F.col("rank")]
    store.update(
        "titles", changes, lambda titles: joins.update_by_key(titles, changes, "imdb_id", ["genres", "genre_primary"], order))
    repaired = stage(
        store.read("titles", changes).join(changes.select("imdb_id").distinct(), "imdb_id", "left_semi"), "repaired_titles")
    rebuilt = genre_map_storage_form(tags.genre_rows(repaired, keep_unknown=True))
    store.update(
        "genre_map", changes,
        lambda rows: rows.join(repaired.select("imdb_id"), "imdb_id", "left_anti").unionByName(rebuilt))

    def with_new_primary(platforms: DataFrame) -> DataFrame:
        joined = platforms.join(repaired.select("imdb_id", F.col("genre_primary").alias("_gp")), "imdb_id", "left")
        return joined.withColumn("genre_primary", F.coalesce(F.col("_gp"), F.col("genre_primary"))).drop("_gp")

    store.update("platforms", changes, with_new_primary)
    return store.read("titles")


def replace_children(store: CatalogStore, name: str, changes: DataFrame, key: str = "imdb_id") -> None:
    """Replace all stored child rows of every key present in ``changes`` with the change rows.

    Rows of other keys stay as they are, repeats included. Null keys never match: a change row without
    a key is added unless the table already has it. Only the parts of the table that the changes' keys
    fall into are rewritten, and applying the same changes twice gives the same table.
    """
    from reelhouse.operators.conform import platforms_storage_form

    store.create_tables_if_absent()
    staged = stage(platforms_storage_form(changes) if name == "platforms" else changes, f"{name}_changes")
    with_key = staged.where(F.col(key).isNotNull())

    def replaced(stored: DataFrame) -> DataFrame:
        kept = stored.join(with_key.select(key).distinct(), key, "left_anti")
        without_key = _not_stored(staged.where(F.col(key).isNull()), stored.where(F.col(key).isNull()), "created_at")
        return kept.unionByName(with_key).unionByName(without_key)

    store.update(name, staged, replaced)

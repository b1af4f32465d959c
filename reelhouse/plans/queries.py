"""Named catalogue queries over an input folder of Parquet tables.

Each function takes a session and the folder holding the input tables (``title_rows``,
``offer_rows``, stored pages and responses, third-party exports) and returns a DataFrame.
Reports over "the stored catalogue" read the tables that :func:`build_catalog` stores.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import breadth, cleaning, features, quantiles, reports, tags
from reelhouse.plans import catalog, jobs
from reelhouse.plans.stores import job_store, prepared_store, prepared_table
from reelhouse.session import stage
from reelhouse.sources.store import CatalogStore
from reelhouse.sources.tables import read_table


NEW_YEAR_2026 = datetime(2026, 1, 1, tzinfo=UTC)


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned titles of the folder's title_rows, computed once per version of that table."""
    def build() -> DataFrame:
        return jobs.clean_titles(_read(spark, folder, "title_rows"))

    return prepared_table(spark, folder, ["title_rows"], "clean_titles", build)


def catalog_store(spark: SparkSession, folder: str) -> CatalogStore:
    """The catalogue built by build_catalog from the folder's title_rows and offer_rows."""
    def prepare(store: CatalogStore) -> None:
        catalog.build_catalog(store, _read(spark, folder, "title_rows"), _read(spark, folder, "offer_rows"))

    return prepared_store(spark, folder, ["title_rows", "offer_rows"], "catalog", prepare)


def _stored(spark: SparkSession, folder: str):
    store = catalog_store(spark, folder)
    return store.read("titles"), store.read("platforms"), store.read("genre_map")


# ---- cleaning ------------------------------------------------------------------------------

def dedupe_titles(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_titles(_read(spark, folder, "title_rows"))


def impute_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_median(_read(spark, folder, "title_rows"), "imdb_rating")


def impute_runtime_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_group_median(_read(spark, folder, "title_rows"), "runtime_min", "content_type")


def normalize_certificate(spark: SparkSession, folder: str) -> DataFrame:
    rows = _read(spark, folder, "title_rows")
    counts = rows.groupBy("certificate").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "certificate", cleaning.certificate_standard(F.col("certificate")).alias("certificate_std"), "rows"
    )


def group_platforms(spark: SparkSession, folder: str) -> DataFrame:
    offers = cleaning.group_platforms(_read(spark, folder, "offer_rows"))
    return offers.groupBy("platform", "platform_group").agg(F.count(F.lit(1)).alias("offers"))


def vote_quantile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    cuts = features.vote_cuts(jobs.kept_title_rows(_read(spark, folder, "title_rows")))
    return cuts.select(
        "n", F.round("q33", 6).cast("double").alias("q33"), F.round("q66", 6).cast("double").alias("q66")
    )


def vote_quantile_cuts_approx(spark: SparkSession, folder: str) -> DataFrame:
    kept = jobs.kept_title_rows(_read(spark, folder, "title_rows"))
    return quantiles.approx_quantiles(kept, "votes", names=["q33", "q66"])


def popularity_tier(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_titles(spark, folder).select("imdb_id", "title", "content_type", "rank", "votes", "popularity_tier")


def standardize_genres(spark: SparkSession, folder: str) -> DataFrame:
    rows = _read(spark, folder, "title_rows").select("imdb_id", "genres")
    out = tags.standardize_genres(rows, preset="repair")
    return out.withColumn("genre_primary_std", F.substring_index("genres_std", "|", 1))


def filter_genre_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    rows = _read(spark, folder, "title_rows").select("imdb_id", "genres")
    return tags.filter_genre_whitelist(rows)


def primary_genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _clean_titles(spark, folder)
    return t.groupBy("genre_primary").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "genre_primary")


def title_features(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.title_features(_read(spark, folder, "title_rows"))


def clean_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning job itself, run on the title rows (not read from an earlier run)."""
    return jobs.clean_titles(_read(spark, folder, "title_rows"))


def clean_platforms(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.clean_platforms(_read(spark, folder, "offer_rows"), _clean_titles(spark, folder))


def enrich_offers_by_title(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import joins

    offers = jobs.clean_offers(_read(spark, folder, "offer_rows"))
    return joins.enrich_offers_by_title(offers, _clean_titles(spark, folder))


def genre_map_rows(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.genre_map_rows(_clean_titles(spark, folder))


def platform_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    p = clean_platforms(spark, folder)
    by_group = p.groupBy(F.col("platform_group").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    by_name = p.groupBy(F.col("platform").alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    return by_group.select(F.lit("platform_group").alias("level"), "value", "cnt").unionByName(
        by_name.select(F.lit("platform").alias("level"), "value", "cnt")
    ).orderBy("level", F.desc("cnt"), "value")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _clean_titles(spark, folder)
    p = jobs.clean_platforms(_read(spark, folder, "offer_rows"), t)
    return catalog.data_quality_report(t, p, jobs.genre_map_rows(t))


def conform_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned titles in storage form; rows that break the schema go to a rejects table."""
    from reelhouse.operators import conform

    passing, rejects = conform.conform_titles(_clean_titles(spark, folder))
    store = job_store(spark, "conform")
    store.create_tables_if_absent()
    catalog.append_rejects(store, rejects)
    return passing


# ---- the stored catalogue ------------------------------------------------------------------

def build_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The build job itself, run on the title and offer rows."""
    return catalog.build_catalog(
        job_store(spark, "catalog"), _read(spark, folder, "title_rows"), _read(spark, folder, "offer_rows"))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    store = catalog_store(spark, folder)
    return reports.table_row_counts({n: store.read(n) for n in ("titles", "platforms", "genre_map")})


def insert_titles_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Target: catalogue of rows scraped before 2026; batch: all rows in storage form."""
    from reelhouse.operators import conform

    store = job_store(spark, "insert-batch")
    store.create_tables_if_absent()
    rows = _read(spark, folder, "title_rows")
    early = jobs.clean_titles(rows.where(F.col("scraped_at") < F.lit(NEW_YEAR_2026)))
    for titles in (early, _clean_titles(spark, folder)):
        batch, _ = conform.conform_titles(titles)
        catalog.insert_if_absent(store, "titles", batch, "imdb_id", catalog.films_first_order())
    return store.read("titles")


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.catalog_summary(_stored(spark, folder)[0])


def rating_by_content_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_by_content_type(_stored(spark, folder)[0])


def primary_genre_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.primary_genre_share(_stored(spark, folder)[0])


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_distribution(_stored(spark, folder)[2])


def era_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.era_summary(_stored(spark, folder)[0])


def dominant_genres(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dominant_genres(_stored(spark, folder)[2])


def runtime_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    return reports.runtime_vs_rating(_stored(spark, folder)[0])


def certificate_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.certificate_breakdown(_stored(spark, folder)[0])


def platform_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_summary(_stored(spark, folder)[1])


def platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_comparison(_stored(spark, folder)[1])


def subscription_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Which subscription to pay for first, second and so on."""
    return breadth.subscription_bundle(_stored(spark, folder)[1])


def platform_kpis_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_platform_kpis(catalog.platform_parts(catalog_store(spark, folder)))


def genre_performance_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_genre_performance(catalog.genre_parts(catalog_store(spark, folder)))


def titles_enriched_view(spark: SparkSession, folder: str) -> DataFrame:
    return reports.vw_titles_enriched(_stored(spark, folder)[0])


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_trend(_stored(spark, folder)[0])


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_histogram(_stored(spark, folder)[0])


def recent_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_share(_stored(spark, folder)[0])


def content_mix_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.content_mix(_stored(spark, folder)[0], "genre_primary")


def content_mix_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    return reports.content_mix(_stored(spark, folder)[1], "platform_group", distinct_titles=True)


def rank_titles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_titles(_stored(spark, folder)[0])


def rank_within_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_within_genre(_stored(spark, folder)[0])


def rolling_rating(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rolling_rating(_stored(spark, folder)[0])


def rating_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_percentiles(_stored(spark, folder)[0])


def cumulative_titles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_titles_by_year(_stored(spark, folder)[0])


def genre_era_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_era_change(_stored(spark, folder)[0])


def top_title_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_title_per_genre(_stored(spark, folder)[0])


def rating_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_vs_previous(_stored(spark, folder)[0])


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hidden_gems(_stored(spark, folder)[0])


def platform_genre_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Titles per platform group and genre, to compare how broad each catalogue is."""
    _, platforms, genre_map = _stored(spark, folder)
    return breadth.platform_genre_mix(platforms, genre_map)


def title_platform_count(spark: SparkSession, folder: str) -> DataFrame:
    """How many platforms carry each title, to tell exclusives from widely licensed titles."""
    titles, platforms, _ = _stored(spark, folder)
    return breadth.title_platform_count(titles, platforms)


def platform_rating_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each platform's titles per rating band, to compare quality beyond the mean."""
    return breadth.platform_rating_band(_stored(spark, folder)[1])


def platform_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that every two platforms share, to see which services duplicate each other."""
    return breadth.platform_overlap(_stored(spark, folder)[1])


def platform_kpis_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Which platform has the best catalogue, straight from raw titles and offers."""
    from reelhouse.operators import conform

    p = jobs.clean_platforms(_read(spark, folder, "offer_rows"), _clean_titles(spark, folder))
    return reports.platform_comparison(conform.platforms_storage_form(p))


# ---- third-party catalogue imports ---------------------------------------------------------

def _exports(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [_read(spark, folder, "scored_catalog"), _read(spark, folder, "listed_catalog")]


def _adapted(spark: SparkSession, folder: str) -> DataFrame:
    """Both import layouts in the common form, written once per version of the two tables.

    The enrichment's vote-quantile passes then scan these rows instead of re-reading and
    re-adapting both exports for each pass.
    """
    from reelhouse.operators import external

    def build() -> DataFrame:
        scored, listed = _exports(spark, folder)
        return external.adapt_scored_catalog(scored, keep=["file_name"]).unionByName(
            external.adapt_listed_catalog(listed, keep=["file_name"])
        )

    return prepared_table(spark, folder, ["scored_catalog", "listed_catalog"], "adapted_imports", build)


def _enriched(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    from reelhouse.operators import external

    return external.enrich_external(_adapted(spark, folder), keep=keep)


def tag_platform_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    names = [t.select("file_name") for t in _exports(spark, folder)]
    files = names[0].unionByName(names[1]).groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return files.select("file_name", external.platform_from_filename(F.col("file_name")).alias("platform"), "rows")


def adapt_scored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    return external.adapt_scored_catalog(_read(spark, folder, "scored_catalog"))


def adapt_listed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    return external.adapt_listed_catalog(_read(spark, folder, "listed_catalog"))


def read_external_catalog(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    return external.read_external_catalog(_exports(spark, folder))


def sample_external(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    scored, listed = _exports(spark, folder)
    s = external.sample_per_file(scored.where(F.col("imdb_score") >= 5.0), "id", 500).select(
        F.lit("scored").alias("layout"), "file_name", F.col("id").alias("source_id"), "title"
    )
    ls = external.sample_per_file(listed, "show_id", 300).select(
        F.lit("listed").alias("layout"), "file_name", F.col("show_id").alias("source_id"), "title"
    )
    return s.unionByName(ls)


def import_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Third-party exports read from their raw CSV text, typed and enriched as catalogue rows."""
    from reelhouse.operators import external
    from reelhouse.session import stage

    files = _read(spark, folder, "csv_files").where(F.col("folder") == "exports")
    return external.enrich_external(stage(external.read_export_files(files), "csv_exports"))


def enrich_external(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder)


def derive_platform_rows(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    return external.derive_platform_rows(_enriched(spark, folder))


def import_genre_rows(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import external

    return external.import_genre_rows(_enriched(spark, folder))


def exclude_known_titles(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import joins

    return joins.exclude_known_titles(read_external_catalog(spark, folder), _clean_titles(spark, folder))


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = _clean_titles(spark, folder).withColumn("source_ordinal", F.lit(0))
    e = _enriched(spark, folder).withColumn("source_ordinal", F.lit(1))
    return t.unionByName(e, allowMissingColumns=True)


def _merge_exports(spark: SparkSession, folder: str, store: CatalogStore) -> DataFrame:
    catalog_store(spark, folder).copy_into(store)
    return catalog.merge_external_catalog(store, _enriched(spark, folder, keep=["file_name"]), _clean_titles(spark, folder))


def merge_external_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The merge job itself, run on a copy of the built catalogue."""
    return _merge_exports(spark, folder, job_store(spark, "merged"))


def _merged_store(spark: SparkSession, folder: str) -> CatalogStore:
    inputs = ["title_rows", "offer_rows", "scored_catalog", "listed_catalog"]
    return prepared_store(spark, folder, inputs, "merged", lambda store: _merge_exports(spark, folder, store))


def merged_platform_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_comparison_from_parts(catalog.platform_parts(_merged_store(spark, folder)))


def offers_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Platforms that exports name for titles the catalogue already has, added to a copy of it."""
    from reelhouse.operators import external

    store = job_store(spark, "exported-offers")
    catalog_store(spark, folder).copy_into(store)
    whole = [t.where("title is not null and release_year is not null") for t in _exports(spark, folder)]
    return catalog.add_exported_offers(store, external.read_external_catalog(whole)).select(
        "imdb_id", "title", "content_type", "platform", "platform_group", "monetization", "imdb_rating", "year",
        "genre_primary", "vote_weighted_score", "is_recent")


def merged_popularity_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every title of the merged catalogue with its popularity tier among all of them."""
    return catalog.tiers_over_catalog(_merged_store(spark, folder))


# ---- genre repair --------------------------------------------------------------------------

def update_genres_by_key(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.functions.genres import primary_of_standard
    from reelhouse.operators import joins

    rows = _read(spark, folder, "title_rows")
    changes = tags.standardize_genres(
        rows.where(F.col("imdb_id").isNotNull() & (F.col("imdb_id") != "")), preset="repair"
    ).select(
        "imdb_id", F.col("genres_std").alias("genres"),
        primary_of_standard(F.col("genres_std")).alias("genre_primary"), "scraped_at", "rank",
    )
    return joins.update_by_key(
        _clean_titles(spark, folder), changes, "imdb_id", ["genres", "genre_primary"],
        [F.col("scraped_at"), F.col("rank")],
    )


def _repair(spark: SparkSession, folder: str, store: CatalogStore) -> DataFrame:
    catalog_store(spark, folder).copy_into(store)
    return catalog.repair_genres(store, _read(spark, folder, "title_rows"))


def repair_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The repair job itself, run on a copy of the built catalogue."""
    return _repair(spark, folder, job_store(spark, "repaired"))


def repaired_genre_performance(spark: SparkSession, folder: str) -> DataFrame:
    repaired = prepared_store(
        spark, folder, ["title_rows", "offer_rows"], "repaired", lambda store: _repair(spark, folder, store))
    return reports.genre_performance_from_parts(catalog.genre_parts(repaired))


# ---- stored pages and responses ------------------------------------------------------------


def resolve_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    out = availability.resolve_external_ids(_read(spark, folder, "title_rows"), _read(spark, folder, "search_responses"))
    return out.select("imdb_id", "title", "year", "content_type", "external_id")


def flatten_provider_offers(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    return availability.flatten_provider_offers(_read(spark, folder, "provider_responses"))


def select_best_offers(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    return availability.select_best_offers(flatten_provider_offers(spark, folder))


def select_latest_responses(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    return availability.select_latest_responses(_read(spark, folder, "provider_responses"))


def availability_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each title joined and left each platform."""
    from reelhouse.operators import history

    return history.availability_history(_read(spark, folder, "provider_responses"))


def title_availability_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """When titles left every platform and came back."""
    from reelhouse.operators import history

    return history.title_availability_gaps(_read(spark, folder, "provider_responses"))


def platform_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Titles gained and lost per platform and month."""
    from reelhouse.operators import history

    return history.platform_churn(_read(spark, folder, "provider_responses"))


def build_availability(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    return availability.build_availability(
        _read(spark, folder, "title_rows"), _read(spark, folder, "search_responses"),
        _read(spark, folder, "provider_responses"),
    )


def offers_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    from reelhouse.operators import availability

    return availability.offers_from_responses(
        _read(spark, folder, "title_rows"), _read(spark, folder, "search_responses"),
        _read(spark, folder, "provider_responses"),
    )


def upsert_platform_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored offers of every title that has fresh provider responses."""
    from reelhouse.operators import availability

    store = job_store(spark, "upserted")
    catalog_store(spark, folder).copy_into(store)
    fresh = availability.offers_from_responses(
        _read(spark, folder, "title_rows"), _read(spark, folder, "search_responses"),
        _read(spark, folder, "provider_responses"))
    catalog.replace_children(store, "platforms", jobs.clean_platforms(fresh, _clean_titles(spark, folder)))
    return store.read("platforms")


# ---- streams and files ---------------------------------------------------------------------

def catalog_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream title_rows into a stored titles table keyed by imdb_id (earliest scrape wins)."""
    from reelhouse.sources.tables import table_path
    from reelhouse.streaming import catalog_stream

    root = job_store(spark, "title-stream").root
    store = catalog_stream.catalog_store_for_stream(spark, root)
    return catalog_stream.run_catalog_stream(spark, table_path(folder, "title_rows"), store, f"{root}/_stream")


def provider_offers_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream provider responses and keep the current best offers per external title."""
    from reelhouse.sources.tables import table_path
    from reelhouse.streaming import provider_stream

    root = job_store(spark, "provider-stream").root
    store = provider_stream.provider_store(spark, root)
    return provider_stream.run_provider_stream(spark, table_path(folder, "provider_responses"), store, f"{root}/_stream")


def export_titles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned titles as a header CSV folder and read them back with the declared schema."""
    from reelhouse import schemas
    from reelhouse.session import fresh_path
    from reelhouse.sources.csv import read_csv_table, write_csv_table

    path = fresh_path(spark, "reelhouse", "exports", "titles_csv")
    write_csv_table(_clean_titles(spark, folder), path)
    return read_csv_table(spark, path, schemas.CLEAN_TITLES)

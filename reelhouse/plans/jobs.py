"""Composed jobs: the cleaning flow from raw rows to cleaned tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import cleaning, features, joins, tags
from reelhouse.session import stage

log = logging.getLogger(__name__)


def kept_title_rows(raw: DataFrame) -> DataFrame:
    """The first scraped row per raw (title, year, content_type), null votes counted as 0.

    Written once to shared storage (see :func:`reelhouse.session.stage`), so this call runs one
    job eagerly. These are exactly the rows :func:`clean_titles` goes on to clean, with the same
    votes, so vote statistics can be read from them directly. Logs how many duplicates went.
    """
    seen = Observation("title_rows")
    kept = cleaning.dedupe_titles(raw.observe(seen, F.count(F.lit(1)).alias("rows")))
    kept = stage(kept.withColumn("votes", F.coalesce(F.col("votes"), F.lit(0)).cast("bigint")), "clean_titles_kept")
    rows, left = seen.get["rows"], kept.count()
    log.info("clean_titles removed %d duplicate rows (%d in, %d kept)", rows - left, rows, left)
    return kept


def clean_titles(raw: DataFrame) -> DataFrame:
    """One cleaned, scored and categorised row per distinct raw (title, year, content_type).

    Order matters: de-duplication runs on the raw text before any trimming, and the median
    fills run before the weighted score and runtime band are derived. All statistics passes
    (rating median, runtime medians, vote cuts) scan the stored de-duplicated rows.
    """
    kept = kept_title_rows(raw)
    out = cleaning.impute_median(kept, "imdb_rating")
    out = cleaning.impute_group_median(out, "runtime_min", "content_type")
    out = cleaning.normalize_certificate(out)
    out = features.add_title_features(out, vote_basis=kept)
    out = cleaning.clean_text(out)
    return cleaning.select_present(out, [*schemas.TITLE_COLUMNS, "row_order"])


def title_features(raw: DataFrame) -> DataFrame:
    """Derived columns on raw title rows (null votes count as 0), one row per input row."""
    out = raw.withColumn("votes", F.coalesce(F.col("votes"), F.lit(0)).cast("bigint"))
    out = features.add_title_features(out)
    return out.select(
        "imdb_id", "title", "content_type", "year", "imdb_rating", "votes", "runtime_min", "genres",
        "decade", "era", "is_recent", "vote_weighted_score", "popularity_tier", "runtime_category",
        "genre_primary",
    )


def clean_offers(offers: DataFrame) -> DataFrame:
    """Offers with trimmed platform names, null platforms dropped and groups recomputed."""
    return cleaning.group_platforms(offers).select(*joins.OFFER_COLUMNS)


def clean_platforms(offers: DataFrame, titles: DataFrame) -> DataFrame:
    """Cleaned offers enriched with their title's rating, year, primary genre, score, recency.

    Joins on imdb_id when both sides carry it, else on the exact title name.
    """
    cleaned = clean_offers(offers)
    if "imdb_id" in offers.columns and "imdb_id" in titles.columns:
        return joins.enrich_offers_by_id(cleaned, titles)
    return joins.enrich_offers_by_title(cleaned, titles)


def genre_map_rows(titles: DataFrame) -> DataFrame:
    """The genre_map table of cleaned titles: one row per genre token, repeats kept."""
    return tags.genre_rows(titles, keep_unknown=True)

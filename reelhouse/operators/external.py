"""Third-party catalogue exports: layout detection, adapters, sampling and derived rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import taxonomy
from reelhouse.functions.genres import primary_of_standard, standardize
from reelhouse.functions.text import utrim
from reelhouse.operators import cleaning, features, tags
from reelhouse.session import stage
from reelhouse.sources.csv_files import read_csv_records

log = logging.getLogger(__name__)

ADAPTED_COLUMNS = [
    "imdb_id", "title", "content_type", "year", "imdb_rating", "votes", "runtime_min", "genres",
    "genre_primary", "certificate", "platform", "source",
]
ENRICHED_COLUMNS = [
    "imdb_id", "title", "content_type", "year", "decade", "era", "is_recent", "imdb_rating", "votes",
    "vote_weighted_score", "popularity_tier", "runtime_min", "runtime_category", "genres",
    "genre_primary", "certificate", "plot", "rank", "platform", "source",
]


def platform_from_filename(col: Column, keywords: Sequence[tuple[str, str]] = taxonomy.FILE_PLATFORM_KEYWORDS) -> Column:
    """Platform named by the first keyword found in the lower-cased file name, else 'Unknown'."""
    name = F.lower(col)
    out = None
    for key, label in keywords:
        cond = name.contains(key)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(taxonomy.UNKNOWN))


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case and trim column names, as exports spell headers inconsistently."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def layout_of(columns: Sequence[str]) -> str | None:
    """'scored' when the export has imdb_score, else 'listed' when it has listed_in, else None."""
    cols = {c.strip().lower() for c in columns}
    if "imdb_score" in cols:
        return "scored"
    if "listed_in" in cols:
        return "listed"
    return None


def _title(col: Column) -> Column:
    return F.coalesce(utrim(col), F.lit(taxonomy.UNKNOWN))


def _certificate(col: Column) -> Column:
    c = utrim(col)
    return F.when(c.isNull() | (c == ""), F.lit(taxonomy.UNKNOWN)).otherwise(c)


def _genres_import(col: Column) -> Column:
    subgenres, separators = tags.PRESETS["import"]
    return standardize(col, subgenres, separators=separators)


def _finish(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    out = df.withColumn("genre_primary", primary_of_standard(F.col("genres")))
    return out.select(*ADAPTED_COLUMNS, *keep)


def adapt_scored_catalog(df: DataFrame, min_score: float = 5.0, keep: Sequence[str] = ()) -> DataFrame:
    """Scored-layout rows with a score of at least ``min_score`` as catalogue title rows."""
    kind = F.upper(F.col("type"))
    rows = df.where(F.col("imdb_score") >= F.lit(min_score)).select(
        F.concat(F.lit("KGL_"), F.col("id")).alias("imdb_id"),
        _title(F.col("title")).alias("title"),
        F.when(kind.isin("SHOW", "TV SHOW"), F.lit("tv_show")).otherwise(F.lit("movie")).alias("content_type"),
        F.col("release_year").cast("int").alias("year"),
        F.col("imdb_score").cast("double").alias("imdb_rating"),
        F.coalesce(F.col("imdb_votes").try_cast("bigint"), F.lit(10000)).cast("bigint").alias("votes"),
        F.col("runtime").try_cast("int").alias("runtime_min"),
        _genres_import(F.translate(F.col("genres"), "'[]", "")).alias("genres"),
        _certificate(F.col("age_certification")).alias("certificate"),
        platform_from_filename(F.col("file_name")).alias("platform"),
        F.lit("kaggle").alias("source"),
        *[F.col(c) for c in keep],
    )
    return _finish(rows, keep)


def adapt_listed_catalog(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Listed-layout rows as catalogue title rows, with rating 7.0 and 10000 votes."""
    kind = F.coalesce(F.upper(F.col("type")), F.lit(""))
    rows = df.select(
        F.concat(F.lit("KGL_"), F.col("show_id")).alias("imdb_id"),
        _title(F.col("title")).alias("title"),
        F.when(kind.contains("TV"), F.lit("tv_show")).otherwise(F.lit("movie")).alias("content_type"),
        F.col("release_year").cast("int").alias("year"),
        F.lit(7.0).alias("imdb_rating"),
        F.lit(10000).cast("bigint").alias("votes"),
        F.lit(None).cast("int").alias("runtime_min"),
        _genres_import(F.col("listed_in")).alias("genres"),
        _certificate(F.col("rating")).alias("certificate"),
        platform_from_filename(F.col("file_name")).alias("platform"),
        F.lit("kaggle").alias("source"),
        *[F.col(c) for c in keep],
    )
    return _finish(rows, keep)


def read_external_catalog(tables: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Adapted rows of every export, each adapted by the layout its headers show.

    Tables of an unknown layout contribute nothing; without any other the result is empty.
    """
    out = None
    for t in tables:
        t = normalize_headers(t)
        layout = layout_of(t.columns)
        if layout == "scored":
            part = adapt_scored_catalog(t, keep=keep)
        elif layout == "listed":
            part = adapt_listed_catalog(t, keep=keep)
        else:
            continue
        out = part if out is None else out.unionByName(part)
    if out is None:
        wanted = dict.fromkeys(["id", "title", "type", "release_year", "imdb_score", "imdb_votes", "runtime", "genres",
                                "age_certification", "file_name", *keep])
        out = adapt_scored_catalog(tables[0].select(*[F.lit(None).cast("string").alias(c) for c in wanted]), keep=keep)
    return out


# Columns of the two export layouts, and the types of those that hold numbers.
LAYOUTS = {
    "scored": ["id", "title", "type", "release_year", "age_certification", "runtime", "genres", "imdb_score", "imdb_votes"],
    "listed": ["show_id", "type", "title", "release_year", "rating", "listed_in"],
}
NUMBERS = {"release_year": "int", "runtime": "double", "imdb_score": "double", "imdb_votes": "bigint"}


def read_export_files(files: DataFrame) -> DataFrame:
    """Adapted rows of third-party exports given as the text of whole CSV files.

    Each file's header tells its layout. A warning names every file of neither layout, and those
    files give no rows. Text that is no number counts as missing.
    """
    columns = dict.fromkeys(c for names in LAYOUTS.values() for c in names)
    records = stage(read_csv_records(files, columns, layout_of=layout_of), "export_records")
    for row in records.where("layout is null").select("row_order.file", "file_name").toLocalIterator():
        log.warning("export %s (%s) has no known layout", row.file_name, row.file)
    parts = []
    for layout, adapt in (("scored", adapt_scored_catalog), ("listed", adapt_listed_catalog)):
        rows = records.where(F.col("layout") == layout).select(*LAYOUTS[layout], "file_name", "row_order")
        parts.append(adapt(cleaning.coerce_numeric(rows, NUMBERS)))
    return parts[0].unionByName(parts[1])


def sample_per_file(df: DataFrame, id_col: str, n: int, seed: str = "42") -> DataFrame:
    """A repeatable sample of at most ``n`` rows per ``file_name``.

    Rows are ordered by md5(seed + id) then id and each file keeps its first ``n``; adding rows
    to one file never changes another file's sample. The rank filter is planned as a per-group
    limit, so each map task keeps at most ``n`` rows per file before the shuffle.
    """
    key = F.md5(F.concat(F.lit(seed), F.col(id_col)))
    w = Window.partitionBy("file_name").orderBy(key, F.col(id_col))
    return df.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def enrich_external(adapted: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Adapted import rows with the derived title columns; no de-duplication or median fill.

    Vote quantiles for the popularity tier are taken over this whole batch.
    """
    out = adapted.withColumn("votes", F.coalesce(F.col("votes"), F.lit(10000)).cast("bigint"))
    out = out.withColumn("imdb_rating", F.coalesce(F.col("imdb_rating"), F.lit(7.0)).cast("double"))
    out = out.withColumn("runtime_min", F.col("runtime_min").cast("double"))
    out = features.add_decade(out)
    out = features.add_era(out)
    out = features.add_is_recent(out)
    out = features.add_vote_weighted_score(out)
    out = features.add_popularity_tier(out)
    out = features.add_runtime_category(out)
    out = out.withColumn("rank", F.lit(None).cast("int")).withColumn("plot", F.lit(""))
    return out.select(*ENRICHED_COLUMNS, *keep)


def derive_platform_rows(enriched: DataFrame) -> DataFrame:
    """One subscription platform row per import row whose platform is known."""
    p = F.col("platform")
    known = enriched.where(p.isNotNull() & (p != "") & (p != taxonomy.UNKNOWN))
    return known.select(
        "imdb_id", "title", "content_type", "platform", F.col("platform").alias("platform_group"),
        F.lit("flatrate").alias("monetization"), "imdb_rating", "year", "genre_primary",
        "vote_weighted_score", "is_recent",
    )


def import_genre_rows(enriched: DataFrame) -> DataFrame:
    """Genre rows of imports: one per standardized genre, none for 'Unknown'."""
    return tags.genre_rows(enriched, keep_unknown=False)

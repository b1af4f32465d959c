"""Cleaning operators: de-duplication, numeric coercion, imputation and label clean-up."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import taxonomy
from reelhouse.functions.text import utrim
from reelhouse.operators.scalar import value_of_group

_NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``keys`` (nulls equal): the one smallest by ``order``.

    Implemented as an aggregation with ``min_by`` rather than a window, so each map task keeps
    only its best row per key before the shuffle; a key holding a large share of the rows never
    lands whole in one task.
    """
    cols = df.columns
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def title_first_order(df: DataFrame) -> list[Column]:
    """Order that picks the first scraped row: lowest rank, lowest id (null last), earliest.

    Rows still tied are broken on ``row_order`` if they carry one, then on their remaining values
    (nulls first), so reruns agree.
    """
    rest = [c for c in ("row_order",) if c in df.columns] + ["imdb_rating", "votes", "runtime_min", "genres", "certificate", "plot"]
    return [F.col("rank"), F.col("imdb_id").isNull(), F.col("imdb_id"), F.col("scraped_at"), *[F.col(c) for c in rest]]


def dedupe_titles(title_rows: DataFrame) -> DataFrame:
    """First scraped row per raw (title, year, content_type), compared exactly."""
    return dedupe_keep_first(title_rows, ["title", "year", "content_type"], title_first_order(title_rows))


def coerce_numeric(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Turn text columns into numbers; text that is not a number becomes null.

    ``cols`` maps a column to its target type. Text goes through double first, so '48.0'
    becomes 48, and is guarded by a numeric pattern, so 'nan' and '5d' become null.
    Integer targets truncate.
    """
    out = df
    for name, target in cols.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.StringType):
            c = F.when(c.rlike(_NUMERIC_TEXT), c.try_cast("double"))
        else:
            c = c.cast("double")
        out = out.withColumn(name, c.try_cast(target))
    return out


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls in ``col`` with the exact median of its non-null values.

    Meant for bounded domains such as ratings: Spark's exact median keeps one counter per
    distinct value. With an even count the two middle values are averaged; the median is
    rounded to 6 places to drop binary noise from that average.
    """
    med = df.agg(F.round(F.median(col), 6).alias("_median")).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), med))


def impute_group_median(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fill nulls in ``col`` with the exact median of the row's ``by`` group.

    A group with no values stays null; a row whose group key is null keeps its value.
    """
    med = df.groupBy(by).agg(F.round(F.median(col), 6).alias("_median"))
    return df.withColumn(col, F.coalesce(F.col(col), value_of_group(med, by, "_median", F.col(by))))


def certificate_standard(col: Column, aliases: Mapping[str, str] = taxonomy.CERTIFICATE_ALIASES) -> Column:
    """Null -> 'Unknown', trim, upper-case, then map aliases ('U/A' -> 'UA', 'NR' -> 'Unrated')."""
    upper = F.upper(utrim(F.coalesce(col, F.lit(taxonomy.UNKNOWN))))
    lookup = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, upper), upper)


def normalize_certificate(df: DataFrame, col: str = "certificate") -> DataFrame:
    return df.withColumn(col, certificate_standard(F.col(col)))


def clean_text(df: DataFrame) -> DataFrame:
    """Trim the title and the plot; a missing plot becomes the empty string."""
    return df.withColumn("title", utrim(F.col("title"))).withColumn(
        "plot", utrim(F.coalesce(F.col("plot"), F.lit("")))
    )


def select_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project to ``cols`` in that order, skipping those the frame does not have."""
    return df.select(*[c for c in cols if c in df.columns])


def platform_group(col: Column, keep: Sequence[str] = taxonomy.PLATFORM_GROUPS) -> Column:
    """The platform itself when it is exactly one of ``keep`` (case matters), else 'Other'."""
    return F.when(col.isin(list(keep)), col).otherwise(F.lit("Other"))


def group_platforms(df: DataFrame, keep: Sequence[str] = taxonomy.PLATFORM_GROUPS) -> DataFrame:
    """Trim platform names, drop offers without one and recompute ``platform_group``."""
    trimmed = df.withColumn("platform", utrim(F.col("platform"))).where(F.col("platform").isNotNull())
    return trimmed.withColumn("platform_group", platform_group(F.col("platform"), keep))

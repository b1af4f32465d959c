"""Attaching one-row statistics (medians, quantile cuts, totals) to every row of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, stats: DataFrame, prefix: str = "") -> DataFrame:
    """Add every column of the one-row frame ``stats`` to each row of ``df``.

    ``stats`` is evaluated once as an uncorrelated scalar subquery and its value is projected onto
    each row, so no join is planned and nothing but that one row is ever shipped to the tasks.
    ``stats`` must yield exactly one row, as a global aggregation does.
    """
    cols = stats.columns
    packed = stats.select(F.struct(*cols).alias("_row")).scalar()
    return df.withColumn("_row", packed).select(
        *[F.col(c) for c in df.columns], *[F.col("_row")[c].alias(prefix + c) for c in cols]
    )


def value_of_group(groups: DataFrame, key: str, value: str, of: Column) -> Column:
    """The ``value`` that ``groups`` holds for the key ``of``; null for an absent or null key.

    For tables with one row for each of a handful of keys (content types). They reach every row as
    one map, so the rows are not shuffled by a key that only takes a few values.
    """
    entries = F.collect_list(F.struct(key, value))
    lookup = groups.where(F.col(key).isNotNull()).agg(F.map_from_entries(entries).alias("_lookup")).scalar()
    return F.try_element_at(lookup, of)

"""Exact quantiles that never gather a column into one task.

The rows are counted per distinct value and the counts range-partitioned by value, so that each task
sums up a short run of the order. Adding the totals of the partitions before gives every value's
positions, from which the wanted order statistics are read. The same steps serve any number of
rows; the only table handled by one task has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stage

_EXACT = "decimal(38,6)"


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[str | Decimal] = ("0.33", "0.66"), names: Sequence[str] | None = None,
    times: str | None = None,
) -> DataFrame:
    """One row: ``n`` (non-null values) and, per p, the linearly interpolated quantile.

    For p the position is h = (n - 1) * p counted from 0 in ascending order; the result
    interpolates between the values at floor(h) and ceil(h), in exact decimal arithmetic.
    Columns are named ``names`` (default q0, q1, ...), typed decimal(38,6); null when n = 0.
    ``times`` names a column that says how often a row's value counts, for rows that were counted before.
    """
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    weight = (F.col(times) if times else F.lit(1)).cast("bigint").alias("w")
    values = df.select(F.col(col).cast("decimal(38,0)").alias("v"), weight).where(F.col("v").isNotNull())
    # Written once, so that the partition totals and the sums inside the partitions agree.
    counts = stage(
        values.groupBy("v").agg(F.sum("w").alias("c")).repartitionByRange("v").select(
            "v", "c", F.spark_partition_id().alias("part")), "value-counts")
    order = Window.orderBy("part")
    totals = counts.groupBy("part").agg(F.sum("c").alias("size")).select(
        F.col("part").alias("_part"),
        (F.sum("size").over(order) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("n"),
    )
    inside = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("inside", F.sum("c").over(inside)).join(
        F.broadcast(totals), F.col("part") == F.col("_part")).withColumn("end", F.col("before") + F.col("inside"))

    found = [F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n")]
    for i, p in enumerate(probs):
        at = (F.col("n") - 1).cast("decimal(20,0)") * F.lit(Decimal(str(p)))
        for side, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            hit = (F.col("end") - F.col("c") <= place) & (place < F.col("end"))
            found.append(F.max(F.when(hit, F.col("v"))).alias(f"{side}{i}"))
        found.append(F.max((at - F.floor(at)).cast("decimal(20,6)")).alias(f"rest{i}"))
    return placed.agg(*found).select("n", *[
        (F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * F.col(f"rest{i}")).cast(_EXACT).alias(name)
        for i, name in enumerate(names)])


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float] = (0.33, 0.66), accuracy: int = 10_000,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row: exact ``n`` and approximate quantiles with rank error at most n / accuracy."""
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    agg = df.agg(
        F.count(col).alias("n"),
        F.percentile_approx(F.col(col).cast("double"), list(probs), accuracy).alias("_q"),
    )
    return agg.select("n", *[F.element_at("_q", i + 1).alias(n) for i, n in enumerate(names)])

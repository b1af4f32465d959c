"""Ranks, tiles and neighbour lookups without single-partition windows.

A window with no PARTITION BY (or one partitioned by a two-valued key such as content type) sorts
every row in one task. These helpers compute the same values with work spread over the cluster:

* ``sorted_ranks`` - RANK over one order, for all rows and within groups: ranks are read off range-sorted
  partitions, and a value that runs on into the next partition takes its first position along.
* ``row_numbers`` - ROW_NUMBER over a total order: range-partition the rows on the order, number
  them inside each partition, and add the row counts of the partitions before. The numbered rows
  are written once to shared storage so the per-partition counts and the rows always agree.
* ``neighbours`` - LAG / LEAD: a window over blocks of consecutive row numbers, each block with
  copies of the rows at its edges.
* ``ntile`` - NTILE from the row number and the total count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stage

_LOCAL_BITS = 33


def sorted_ranks(
    df: DataFrame, value: Column, ties: Sequence[Column], ranks: dict[str, Column | None],
    descending: bool = True, number: str | None = None, partitions: int | None = None,
) -> DataFrame:
    """Add ranks by ``value``: per name in ``ranks``, RANK within the given group, or over all rows for None.

    Rows with equal values share a rank and leave a gap. Descending order puts nulls last, ascending puts
    them first. ``ties`` makes the order total, so that many equal values still spread over partitions, and
    ``number`` adds each row's 1-based position in that order.

    The rows are range-partitioned on the order and ranked within their partition, then written once. One
    small row per partition and group says how many rows came before and at which rank the value began
    that the partition starts with. Titles are never joined or shuffled on the value.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_first(), *ties]
    groups = {out: F.lit(0) if group is None else group for out, group in ranks.items()}
    if number:
        groups[number] = F.lit(0)
    keyed = df.withColumn("_v", value).withColumns({f"_g_{out}": group for out, group in groups.items()})
    local = keyed.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    for out in groups:
        within = Window.partitionBy("_pid", f"_g_{out}")
        local = local.withColumn(
            out, F.row_number().over(within.orderBy(*order)) if out == number else F.rank().over(within.orderBy(order[0])))
    local = stage(local, "sorted-ranks")

    result = local
    for out in groups:
        group = f"_g_{out}"
        borders = local.groupBy("_pid", group).agg(
            F.count(F.lit(1)).alias("_n"), F.max(out).alias("_last_rank"),
            F.min_by("_v", out).alias("_first"), F.max_by("_v", out).alias("_last"))
        so_far = Window.partitionBy(group).orderBy("_pid")
        before = F.coalesce(F.sum("_n").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        borders = borders.withColumn("_before", before).withColumn(
            "_began", F.min(F.col("_before") + F.col("_last_rank")).over(Window.partitionBy(group, "_last")))
        goes_on = F.lag("_last").over(so_far).eqNullSafe(F.col("_first")) & F.lag(F.lit(True)).over(so_far)
        borders = borders.select(
            F.col("_pid").alias("_p"), F.col(group).alias("_g"), "_before", "_first",
            F.when(goes_on, F.lag("_began").over(so_far)).alias("_began"))
        here = F.col("_before") + F.col(out)
        carried = F.col("_began").isNotNull() & F.col("_v").eqNullSafe(F.col("_first"))
        rank = here if out == number else F.when(carried, F.col("_began")).otherwise(here)
        result = (
            result.join(borders, (F.col("_pid") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
            .withColumn(out, rank.cast("bigint")).drop("_p", "_g", "_before", "_first", "_began")
        )
    return result.drop("_v", "_pid", *[f"_g_{out}" for out in groups])


def row_numbers(df: DataFrame, order: Sequence[Column], out: str = "_rn", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order`` (make the order total).

    Rows are range-partitioned on the order and sorted inside each partition, then numbered
    with ``monotonically_increasing_id`` (partition index in the high bits, position in the
    low bits). That intermediate is written once below ``spark.checkpoint.dir``; the offsets are
    the running row counts of the partitions before, a table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    staged = stage(tagged, "row-numbers")
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = staged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    numbered = staged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, F.col("_off") + local + 1).drop("_pid", "_off", "_mid")


def neighbours(
    df: DataFrame, rn: str, wanted: Sequence[tuple[int, Sequence[str], str]], same: Sequence[str] = (),
    block: int = 1 << 20,
) -> DataFrame:
    """For each (offset, cols, prefix) add ``prefix + col`` from the row ``offset`` positions
    earlier (LAG, offset > 0) or later (LEAD, offset < 0) in the 1..n numbering ``rn``.

    The rows are cut into blocks of ``block`` consecutive numbers. Each block also receives copies
    of the few rows just before and after it (as many as the largest offset), so a plain window
    partitioned by block finds every neighbour: one shuffle for all offsets, at most ``block``
    rows (plus the copies) in any window partition. When ``same`` is given the neighbour must
    share those columns (a partitioned LAG over a numbering that groups them together).
    """
    back = max([o for o, _, _ in wanted if o > 0], default=0)
    ahead = max([-o for o, _, _ in wanted if o < 0], default=0)
    # A neighbour then lies at most one block away.
    block = max(block, back, ahead, 1)
    number = F.col(rn) - F.lit(1)
    blk = F.floor(number / F.lit(block))
    pos = F.pmod(number, F.lit(block))
    targets = [F.struct(blk.alias("b"), F.lit(False).alias("h"))]
    if back:
        targets.append(F.when(pos >= block - back, F.struct((blk + 1).alias("b"), F.lit(True).alias("h"))))
    if ahead:
        targets.append(F.when(pos < ahead, F.struct((blk - 1).alias("b"), F.lit(True).alias("h"))))
    copies = df.withColumn("_t", F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull())))
    w = Window.partitionBy(F.col("_t.b")).orderBy(rn)
    added = []
    for offset, cols, prefix in wanted:
        def at(c: str) -> Column:
            return F.lag(c, offset).over(w) if offset > 0 else F.lead(c, -offset).over(w)

        match = F.lit(True)
        for c in same:
            match = match & at(c).eqNullSafe(F.col(c))
        added += [F.when(match, at(c)).alias(prefix + c) for c in cols]
    out = copies.select(*df.columns, "_t", *added)
    return out.where(~F.col("_t.h")).drop("_t")


def neighbour(df: DataFrame, rn: str, offset: int, cols: Sequence[str], prefix: str,
              same: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix + col`` from the row ``offset`` positions earlier (LAG) or later (negative)."""
    return neighbours(df, rn, [(offset, cols, prefix)], same)


def ntile(rn: Column, n: Column, tiles: int) -> Column:
    """NTILE(tiles) from a 1-based row number and the row count: the first n mod tiles hold one more."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((rn - big - 1) / q) + 1
    ).cast("int")

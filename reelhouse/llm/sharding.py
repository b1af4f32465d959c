"""Shards of equal row counts, cut from a Hilbert curve over the documents' metadata.

Documents that are close in every chosen dimension (language, source, length) get close curve
positions, so a shard, and each file or row group in it, covers a small box of the metadata space.
A reader that filters on any of the dimensions can then skip most files by their min/max
statistics.

Everything here is DataFrame functions. The position of a row in the whole order is its offset in
a small group (one curve cell and one salt) plus the sizes of the groups before it, so no task
sorts a hot cell alone and nothing is sorted globally.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import stage

ROWS_PER_GROUP = 100_000
MIN_SALTS = 64


@cache
def curve_steps(dims: int) -> tuple[tuple[int, int], ...]:
    """The Hilbert curve of ``dims`` dimensions as a finite-state machine.

    The state says how the curve enters and leaves the current cube. Entry ``state * 2^dims +
    corner`` holds the corner's place on the curve and the state inside that corner.
    """
    corners = 1 << dims

    def turn(bits: int, by: int) -> int:
        by %= dims
        return ((bits << by) | (bits >> (dims - by))) & (corners - 1)

    def gray(i: int) -> int:
        return i ^ (i >> 1)

    place = {gray(i): i for i in range(corners)}

    def entry(i: int) -> int:
        return gray((i - 1) & ~1) if i else 0

    def axis(i: int) -> int:
        odd = i if i & 1 else i - 1
        return ((~odd & (odd + 1)).bit_length() - 1) % dims if i else 0

    steps = []
    for state in range(corners * dims):
        start, along = divmod(state, dims)
        for corner in range(corners):
            i = place[turn(corner ^ start, -(along + 1))]
            then = (start ^ turn(entry(i), along + 1)) * dims + (along + axis(i) + 1) % dims
            steps.append((i, then))
    return tuple(steps)


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """The curve position (long) of a cell given by whole coordinates of ``bits`` bits each."""
    dims = len(coordinates)
    steps = curve_steps(dims)
    places, states = F.array(*[F.lit(s[0]) for s in steps]), F.array(*[F.lit(s[1]) for s in steps])

    def step(at: Column, bit: Column) -> Column:
        corner = sum(
            (F.call_function("shiftright", c.cast("int"), bit).bitwiseAND(1) * (1 << k)
             for k, c in enumerate(coordinates)),
            F.lit(0),
        )
        entry = at["state"] * (1 << dims) + corner
        return F.struct(
            F.get(states, entry).alias("state"),
            (at["position"] * (1 << dims) + F.get(places, entry)).alias("position"),
        )

    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("long").alias("position"))
    levels = F.array(*[F.lit(b) for b in reversed(range(bits))])
    return F.aggregate(levels, start, step)["position"]


def grid_cuts(df: DataFrame, dimension: str, bits: int) -> list:
    """At most ``2^bits - 1`` values of a column, of any ordered type, that split its rows about evenly.

    A column with no more distinct values than that is cut at each of them. Rows are counted per whole
    value, so strings with a long common prefix are told apart and every run finds the same cuts.
    """
    cells = 1 << bits
    counts = df.where(F.col(dimension).isNotNull()).groupBy(F.col(dimension).alias("value")).agg(
        F.count(F.lit(1)).alias("n"))
    ranged = stage(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    every = Window.partitionBy(F.lit(0))  # one row per partition
    parts = ranged.groupBy("part").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values")).select(
        "part", F.sum("rows").over(every).alias("total"), F.sum("values").over(every).alias("distinct"),
        (F.sum("rows").over(every.orderBy("part")) - F.col("rows")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    placed = ranged.join(F.broadcast(parts), "part").withColumn("upto", upto)
    crosses = F.expr(f"least(upto * {cells} div total, {cells - 1}) > (upto - n) * {cells} div total")
    return sorted(r.value for r in placed.where(crosses | (F.col("distinct") < cells)).select("value").collect())


def _cell(value: Column, cuts: list) -> Column:
    """How many of the cuts a value has reached; none if it is null."""
    return sum((F.coalesce(value >= F.lit(c), F.lit(False)).cast("int") for c in cuts), F.lit(0))


def hilbert_shards(
    df: DataFrame, key: str, dimensions: list[str], shards: int = 8, bits: int = 4
) -> DataFrame:
    """Assign every row of ``df`` to one of ``shards`` runs of the Hilbert curve.

    Returns ``df`` with three more columns: ``curve`` (the row's cell on the curve), ``shard``
    (0 to ``shards - 1``; row counts differ by one at most) and ``slot`` (the row's place in its
    shard, gapless from 0). They replace columns of those names.

    A null in a dimension counts as its lowest value. Rows that tie (the same cell) are spread
    evenly and ordered by ``key``; repeated rows and null keys each get a place of their own. An
    empty table gives an empty result.
    """
    cuts = [grid_cuts(df, d, bits) for d in dimensions]
    total = df.count()
    salts = max(MIN_SALTS, -(-total // ROWS_PER_GROUP))
    cells = [_cell(F.col(d), c) for d, c in zip(dimensions, cuts, strict=True)]
    placed = df.withColumns({
        "curve": hilbert_index(cells, bits),
        "__salt": F.pmod(F.xxhash64(F.col(key)), F.lit(salts)).cast("int"),
    })

    groups = placed.groupBy("curve", "__salt").agg(F.count(F.lit(1)).alias("__n"))
    before = lambda w: F.coalesce(F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per curve cell, of which there are 2^(bits * dimensions) at most.
    starts = groups.groupBy("curve").agg(F.sum("__n").alias("__n")).select(
        F.col("curve").alias("__cell"), before(Window.orderBy("curve")).alias("__start"))
    offsets = groups.withColumn("__in_cell", before(Window.partitionBy("curve").orderBy("__salt"))).join(
        starts, F.col("curve") == F.col("__cell")).select(
        F.col("curve").alias("__cell"), F.col("__salt").alias("__cell_salt"),
        (F.col("__start") + F.col("__in_cell")).alias("__offset"))

    order = Window.partitionBy("curve", "__salt").orderBy(key)
    ranked = placed.withColumn("__row", F.row_number().over(order) - 1).join(
        offsets, (F.col("curve") == F.col("__cell")) & (F.col("__salt") == F.col("__cell_salt")))
    rank = (F.col("__offset") + F.col("__row")).cast("long")
    shard = F.expr(f"(__rank * {shards}L) div {max(total, 1)}L")
    first = F.expr(f"(shard * {max(total, 1)}L + {shards - 1}L) div {shards}L")
    return (
        ranked.withColumn("__rank", rank)
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("__rank") - first)
        .drop("__salt", "__cell", "__cell_salt", "__offset", "__row", "__rank")
    )


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write one folder per shard, its rows in curve order so that files and row groups prune."""
    count = sharded.agg(F.max("shard")).first()[0]
    parts = ((count or 0) + 1) * files_per_shard
    (
        sharded.repartitionByRange(parts, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )

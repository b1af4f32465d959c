"""When titles joined and left platforms, from repeated provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import utrim
from reelhouse.operators import cleaning
from reelhouse.operators.availability import flatten_provider_offers, select_best_offers

_TITLE = ["external_id", "content_type"]


def _listings(responses: DataFrame) -> DataFrame:
    """One row per response and platform it lists, numbered per title in order of time.

    Responses whose body has no results object are ignored, and of those fetched at the same time
    the one with the last body counts. ``next`` is the time of the title's following response.
    """
    readable = F.try_variant_get(F.try_parse_json("body"), "$.results", "map<string,variant>").isNotNull()
    snapshots = responses.where(readable).groupBy(*_TITLE, "fetched_at").agg(F.max("body").alias("body"))
    in_time = Window.partitionBy(*_TITLE).orderBy("fetched_at")
    numbered = snapshots.select(
        *_TITLE, "fetched_at", F.row_number().over(in_time).alias("at"), F.lead("fetched_at").over(in_time).alias("next"))
    listed = select_best_offers(flatten_provider_offers(snapshots)).select(*_TITLE, "fetched_at", "platform")
    return listed.join(numbered, [*_TITLE, "fetched_at"])


def _runs(responses: DataFrame) -> DataFrame:
    """One row per title, platform and unbroken run of responses; ``at`` is the number of its first."""
    # Consecutive responses differ from their rank by the same number.
    run = F.col("at") - F.row_number().over(Window.partitionBy(*_TITLE, "platform").orderBy("at"))
    return _listings(responses).withColumn("run", run).groupBy(*_TITLE, "platform", "run").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.max_by("next", "at").alias("gone_at"), F.count(F.lit(1)).alias("snapshots"), F.min("at").alias("at"))


def availability_history(responses: DataFrame) -> DataFrame:
    """One row per title, platform and unbroken run of responses that list the platform.

    ``gone_at`` is the time of the first response after the run.
    """
    return _runs(responses).select(*_TITLE, "platform", "first_seen", "last_seen", "gone_at", "snapshots")


def title_availability_gaps(responses: DataFrame) -> DataFrame:
    """One row per time that a title left every platform and came back, with the gap's length in days."""
    carried = _listings(responses).groupBy(*_TITLE, "at").agg(F.min("fetched_at").alias("fetched_at"), F.min("next").alias("next"))
    in_time = Window.partitionBy(*_TITLE).orderBy("at")
    back = carried.withColumns({"returned_at": F.lead("fetched_at").over(in_time), "back": F.lead("at").over(in_time)})
    micros = F.unix_micros("returned_at") - F.unix_micros("left_at")
    return back.where(F.col("back") > F.col("at") + 1).withColumnRenamed("next", "left_at").select(
        *_TITLE, "left_at", "returned_at", (micros / 86_400_000_000).alias("gap_days"))


def platform_churn(responses: DataFrame) -> DataFrame:
    """Titles that each platform gained and lost per month, and how many it has at the month's end.

    A title that a platform carries in the very first response about it is ``first_found``, as nobody
    knows when it joined.
    """
    def event(time: str, first: Column, gained: Column, lost: Column) -> Column:
        return F.struct(F.trunc(time, "month").alias("month"), first.cast("long").alias("first_found"),
                        gained.cast("long").alias("gained"), lost.cast("long").alias("lost"))

    known, no = F.col("at") == 1, F.lit(False)
    events = F.array(event("first_seen", known, ~known, no), event("gone_at", no, no, F.lit(True)))
    so_far = Window.partitionBy("platform").orderBy("month")
    return (
        _runs(responses).select("platform", F.explode(events).alias("e")).where(F.col("e.month").isNotNull())
        .groupBy("platform", F.col("e.month").alias("month"))
        .agg(*[F.sum(f"e.{c}").alias(c) for c in ("first_found", "gained", "lost")])
        .withColumn("titles", F.sum(F.col("first_found") + F.col("gained") - F.col("lost")).over(so_far))
    )


_NUMBERS = {"year": "int", "imdb_rating": "double", "votes": "bigint", "runtime_min": "double"}
TITLE_DETAILS = ["title", "content_type", *_NUMBERS, "genres", "certificate", "plot"]


def title_history(records: DataFrame) -> DataFrame:
    """One row per title and period in which its details stayed the same.

    ``records`` are title records as text with ``received_at`` and ``row_order``; of a title's records received at
    the same time the last counts. A detail that a record lacks keeps its previous value. Records without an
    id are skipped, and ``valid_to`` is null for the current version.
    """
    typed = cleaning.coerce_numeric(records.where(F.col("imdb_id") != ""), _NUMBERS)
    details = [c if c in _NUMBERS else F.nullif(utrim(F.col(c)), F.lit("")).alias(c) for c in TITLE_DETAILS]
    last = typed.select("imdb_id", "received_at", "row_order", F.struct(*details).alias("d")).groupBy("imdb_id", "received_at").agg(
        F.max_by("d", "row_order").alias("d"))
    in_time = Window.partitionBy("imdb_id").orderBy("received_at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = last.select("imdb_id", "received_at", F.struct(
        *[F.last(f"d.{c}", ignorenulls=True).over(so_far).alias(c) for c in TITLE_DETAILS]).alias("d"))
    changed = filled.withColumn("before", F.lag("d").over(in_time)).where(~F.col("before").eqNullSafe(F.col("d")))
    return changed.select(
        "imdb_id", "d.*", F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_time).alias("valid_to"))

"""How a corpus's filters interact: what each one removes, in every order they can be applied.

A filter is a yes/no column that says whether a document fails it. For every part of the corpus (a
language, say) each filter has a sorted list of the documents that fail it. What a filter still removes
after others have run is the difference between its list and the union of theirs. The lists are cut
into ranges of ids that one task holds at a time, galloping merges give the sizes per range, and the
sizes add up. No list is ever held whole, and all orders come from one pass over the documents.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import combinations, permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import text_or_empty, words_of
from reelhouse.session import stage


def gallop(ids: list[int], at: int, value: int) -> int:
    """The first place from ``at`` on whose id is ``value`` or more, found by doubling steps."""
    step, high = 1, at
    while high < len(ids) and ids[high] < value:
        at = high + 1
        high += step
        step *= 2
    return bisect_left(ids, value, at, min(high, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of the sorted ``lists``, once each: whole runs are taken from the list that is behind."""
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    merged: list[int] = []
    while heads:
        heads.sort()
        low, k, at = heads.pop(0)
        ids = lists[k]
        if not heads:
            return merged + ids[at:]
        bound = heads[0][0]
        end = gallop(ids, at, bound) if low < bound else at
        merged += ids[at:end]
        end += end < len(ids) and ids[end] == bound  # the other list still has it
        if end < len(ids):
            heads.append((ids[end], k, end))
    return merged


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The sorted ``ids`` that the sorted list ``others`` lacks."""
    left: list[int] = []
    at = other = 0
    while at < len(ids):
        other = gallop(others, other, ids[at])
        if other == len(others):
            return left + ids[at:]
        end = gallop(ids, at, others[other])
        left += ids[at:end]
        at = end + (end < len(ids) and ids[end] == others[other])
    return left


def range_sizes(count: int, failing: list[list[int]], watched: list[list[int]]) -> list[tuple[int, ...]]:
    """For every filter and every set of others before it, what it does to ``count`` documents.

    Each row holds the set (as bits), the filter's number, and how many documents are left after it, are
    removed by it, fail it but were removed before, fail it alone, and are removed by it from each of the
    ``watched`` lists.
    """
    filters = range(len(failing))
    sets = [s for n in range(len(failing) + 1) for s in combinations(filters, n)]
    gone = {sum(1 << f for f in s): union([failing[f] for f in s]) for s in sets}
    everything = (1 << len(failing)) - 1
    removed = {(s, f): difference(failing[f], gone[s]) for s in gone for f in filters if not s >> f & 1}
    return [
        (s, f, count - len(gone[s | 1 << f]), len(ids), len(failing[f]) - len(ids),
         len(removed[everything ^ 1 << f, f]), *(len(ids) - len(difference(ids, w)) for w in watched))
        for (s, f), ids in removed.items()
    ]


def audit_filters(
    verdicts: DataFrame, filters: dict[str, str], watched: dict[str, str], part: str = "part", key: str = "doc_id"
) -> DataFrame:
    """What each filter does at each step of each order in which ``filters`` can be applied.

    ``filters`` maps one-letter names to boolean columns that are true where a document fails, and
    ``watched`` maps output columns to boolean columns of documents to keep an eye on. Nulls count as
    false. Returns per ``part`` (null: empty string), ``filter_order`` and ``step`` (from 1) the numbers of
    documents that are ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail it but went
    earlier) and ``unique_fails`` (they fail nothing else), one column per watched kind among the
    removed, and ``shapley``, the filter's removals added up over all orders. Rows are counted as they stand,
    also repeated ones and those with a null key. An empty table has no parts, so its result is empty.

    The work grows with the factorial of the number of filters; it is meant for up to six.
    """
    sums = ["kept", "removed", "redundant", "unique_fails", *watched]
    width = len(filters)
    kept = pa.schema([("part", pa.string()), ("before", pa.int32()), ("filter", pa.int32()),
                      *[(name, pa.int64()) for name in sums]])

    def sizes(batches):
        for batch in batches:
            parts = batch.column(0)
            for name in parts.unique():
                here = batch.filter(pc.equal(parts, name))
                # A document's id within its range is its place in the sorted rows.
                lists = [pc.indices_nonzero(column).to_pylist() for column in here.columns[1:]]
                rows = range_sizes(here.num_rows, lists[:width], lists[width:])
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), list(kept)[1:], strict=True)]
                yield pa.record_batch([pa.array([name.as_py()] * len(rows)), *columns], schema=kept)

    flags = [F.coalesce(F.col(c), F.lit(False)).alias(f"_{i}") for i, c in enumerate([*filters.values(), *watched.values()])]
    rows = verdicts.select(F.coalesce(F.col(part), F.lit("")).alias("_part"), F.col(key).alias("_key"), *flags)
    ranges = rows.repartitionByRange("_part", "_key").sortWithinPartitions("_part", "_key").drop("_key")
    per_set = (
        ranges.mapInArrow(sizes, ", ".join(["part string, before int, filter int", *[f"{c} long" for c in sums]]))
        .groupBy("part", "before", "filter").agg(*[F.sum(c).alias(c) for c in sums])
    )

    names = list(filters)
    orders = [
        ("".join(names[f] for f in order), step + 1, sum(1 << f for f in order[:step]), order[step])
        for order in permutations(range(width)) for step in range(width)
    ]
    steps = verdicts.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int")
    # A set of k others stands before a filter in k! (n - 1 - k)! orders.
    times = F.element_at(F.array(*[F.lit(factorial(k) * factorial(width - 1 - k)) for k in range(width)]),
                         F.bit_count("before") + 1)
    total = per_set.groupBy("part", "filter").agg(F.sum(F.col("removed") * times).alias("shapley"))
    return (
        per_set.join(total, ["part", "filter"]).join(F.broadcast(steps), ["before", "filter"])
        .select("part", "filter_order", "step", *sums, "shapley")
    )


def later_copies(docs: DataFrame, digest: str, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``copy``: whether a row with a smaller ``key`` has the same ``digest``.

    Only the smallest key of every digest is looked up, by that key, so that a text with millions of
    copies doesn't gather them in one task. A row with a null key is no copy.
    """
    first = docs.groupBy(digest).agg(F.min(key).alias("_first")).withColumnRenamed(digest, "_digest")
    same = (F.col(key) == F.col("_first")) & (F.col(digest) == F.col("_digest"))
    joined = docs.join(first, same, "left")
    return joined.withColumn("copy", F.col("_first").isNull() & F.col(key).isNotNull()).drop("_first", "_digest")


def judge_texts(docs: DataFrame, text: Column, words: Column) -> DataFrame:
    """``docs`` with one column per fixed filter on a text, true where it fails.

    ``short`` (under 100 words), ``repetitive`` (under 80 % of the words are distinct), ``shouting`` (over
    10 % of the characters are A-Z) and ``symbols`` (any of ``#$%&*|``).
    """
    count = F.size("_words")
    return docs.withColumn("_words", words).select(
        *docs.columns,
        (count < 100).alias("short"),
        (100 * F.size(F.array_distinct("_words")) < 80 * count).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long")).alias("shouting"),
        text.rlike("[#$%&*|]").alias("symbols"),
    )


def audit_fixed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How five common corpus filters interact, per language, on the whole texts of ``docs``.

    The filters are those of :func:`judge_texts` as A to D, and E for texts that a smaller ``doc_id`` has
    too. Removed documents that ``labels`` marks as good or as toxic are counted as ``good_lost`` and
    ``toxic_lost``; of several label rows for one document, any may mark it. Null texts count as empty.
    """
    text = text_or_empty(F.col("text"))
    read = docs.select("doc_id", F.col("lang").alias("part"), text.alias("text"))
    digest = F.unhex(F.sha2(F.encode("text", "UTF-8"), 256)).alias("digest")
    judged = judge_texts(read, F.col("text"), words_of(F.col("text"))).select(
        "doc_id", "part", digest, "short", "repetitive", "shouting", "symbols")
    marks = labels.groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # The texts are read once; copies, labels and ranges of ids need only these narrow rows.
    verdicts = later_copies(stage(judged, "filter-verdicts"), "digest").join(marks, "doc_id", "left")
    return audit_filters(
        verdicts, {"A": "short", "B": "repetitive", "C": "shouting", "D": "symbols", "E": "copy"},
        {"good_lost": "good", "toxic_lost": "toxic"})

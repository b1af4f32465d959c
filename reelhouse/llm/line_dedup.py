"""Removal of passages of three or more lines that stand earlier in the corpus.

Every three consecutive lines of a document form a window. A window that was seen before, in a
document with a smaller id or higher up in the same one, marks its three lines, and the marks of
overlapping windows merge into the passage to remove. Single common lines ("Read more") stay,
because one line alone is never a window.

Everything here is DataFrame functions. Only hashes and positions are shuffled to find repeats; a
window that a third of the corpus shares is first reduced to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import has_word, text_or_empty

LINES = 3


def line_windows(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per window of three consecutive lines: its two hashes, document and line numbers.

    Blank lines are passed over, so they neither form nor break a window.
    """
    lines = F.filter(
        F.transform(
            F.split(text_or_empty(F.col(text)), "\n"),
            lambda line, i: F.struct(
                i.alias("at"), F.xxhash64(line).alias("long"), F.hash(line).alias("short"),
                has_word(line).alias("full")),
        ),
        lambda line: line["full"],
    )

    def window(i):
        three = [F.get(F.col("lines"), i + k) for k in range(LINES)]
        return F.struct(
            F.xxhash64(*[x["long"] for x in three]).alias("long"),
            F.hash(*[x["short"] for x in three]).alias("short"),
            F.array(*[x["at"] for x in three]).alias("at"),
        )

    return (
        docs.where(F.col(key).isNotNull())
        .select(F.col(key).alias("doc"), lines.alias("lines"))
        .where(F.size("lines") >= LINES)
        .select("doc", F.explode(F.transform(F.sequence(F.lit(0), F.size("lines") - LINES), window)).alias("w"))
        .select("doc", "w.long", "w.short", "w.at")
    )


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeated passages: the numbers (from 0) of the lines to remove."""
    windows = line_windows(docs, key, text)
    first = (
        windows.groupBy("long", "short")
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.max(F.struct("doc", "at")).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select(F.col("long").alias("long1"), F.col("short").alias("short1"), "first")
    )
    same = (F.col("long") == F.col("long1")) & (F.col("short") == F.col("short1"))
    return (
        windows.join(first, same)
        .where(F.struct("doc", "at") != F.col("first"))
        .groupBy("doc")
        .agg(F.array_distinct(F.flatten(F.collect_set("at"))).alias("lines"))
    )


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", keep_emptied: bool = True
) -> DataFrame:
    """``docs`` with each repeated three-line passage kept only where it stands first.

    First means the smallest ``key``, then the highest place in the text. The other columns, also
    ones with the names used in here, pass through unchanged, and so does every row: a document
    whose lines all stand earlier is left with an empty text, or goes if ``keep_emptied`` is false. A text of fewer than three lines, a
    null text and a row with a null key stay as they are. Rows that share a key count as one
    document.
    """
    marked = repeated_lines(docs, key, text).select(F.col("doc").alias("__doc"), F.col("lines").alias("__lines"))
    lines = F.split(F.col(text), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__lines"))
    cut = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    joined = docs.join(marked, F.col(key) == F.col("__doc"), "left")
    if not keep_emptied:
        joined = joined.where(F.col("__lines").isNull() | has_word(cut))
    return joined.select(*[
        F.when(F.col("__lines").isNull(), F.col(c)).otherwise(cut).alias(c) if c == text else F.col(f"`{c}`")
        for c in docs.columns
    ])

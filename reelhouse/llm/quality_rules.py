"""Quality rules whose limits follow each language and source instead of fixed cutoffs.

Four shares describe a document: symbols, repeated lines, repeated words and characters per word.
For each (language, source) pair, a mergeable sketch holds the shares' quartiles, and a document
is dropped when one of its shares lies far outside its own group's usual range. A forum that
quotes a lot and an encyclopedia that never does therefore get different limits.

Everything here is DataFrame functions. A sketch counts values on a fixed logarithmic grid. Counts
add up to the same whatever the order, so every run finds the same limits. They are built per task and
merged, so a source that holds a third of all rows costs a few hundred small rows per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.columns import has_word, text_or_empty, words_of
from reelhouse.session import stage

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PCT = 30

# Shares to judge, each with the least distance from the upper quartile that counts as unusual.
# It keeps groups whose documents are all alike from dropping every small deviation.
SHARES = {"symbol_share": 0.05, "dup_line_share": 0.3, "repeat_share": 0.15, "chars_per_word": 3.0}
FENCE = 3.0
# Each step of the grid is one per cent higher than the one before; shares below the smallest count as zero.
GRID_STEP = 1.01
SMALLEST = 1e-6


def text_measures(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple = ()) -> DataFrame:
    """Counts per document: words, their characters, symbols, repeated lines, repeated words and lines.

    ``n_repeat_words`` counts the words inside eight-word windows that the text holds twice or
    more. A null or empty text has zeros.
    """
    lines = F.filter(F.split(text_or_empty(F.col(text)), "\n"), has_word)
    words = docs.select(
        F.col(key), *carry, words_of(F.col(text)).alias("words"), lines.alias("lines"))
    hashed = words.select(
        key, *carry,
        F.size("words").cast("long").alias("n_words"),
        F.array_join("words", "").alias("chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    # A window's hash gives up its lowest bits to hold the window's place, so that one sort of
    # plain numbers brings equal windows together.
    placed = hashed.withColumn("bits", F.length(F.bin("n_words")).cast("int")).withColumn(
        "windows",
        F.when(F.col("n_words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.sort_array(F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("h") - WINDOW, F.lit(0))),
                lambda i: F.call_function(
                    "shiftleft", F.xxhash64(*[F.get("h", i + k) for k in range(WINDOW)]), F.col("bits")
                ).bitwiseOR(i.cast("long")),
            ))
        ),
    )

    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("bits")) == 0

    found_twice = F.filter("windows", lambda w, i: F.coalesce(
        same(w, F.get("windows", i - 1)) | same(w, F.get("windows", i + 1)),
        same(w, F.get("windows", i - 1)), same(w, F.get("windows", i + 1)), F.lit(False)))
    places = F.sort_array(F.transform(
        found_twice, lambda w: w.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("places", none, lambda at, p: F.struct(
        (p + WINDOW).alias("end"), (at["n"] + p + WINDOW - F.greatest(p, at["end"])).alias("n")))["n"]
    symbols = F.length("chars") - F.length(F.translate("chars", SYMBOLS, ""))
    return placed.withColumn("places", places).select(
        key, *carry, "n_words",
        F.length("chars").cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        "n_dup_lines",
        covered.alias("n_repeat_words"),
        "n_lines",
    )


def _shares(measures: DataFrame) -> DataFrame:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return measures.withColumns({
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
    })


def adaptive_limits(shares: DataFrame, groups: list[str]) -> DataFrame:
    """The highest usual value of each share per group: upper quartile plus a few quartile ranges."""
    step = lambda value: F.when(value >= SMALLEST, F.ceil(F.log(value / SMALLEST) / math.log(GRID_STEP))).otherwise(-1)
    steps = shares.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(s).alias("share"), step(F.col(s)).cast("int").alias("step")) for s in SHARES])).alias("at"))
    sketch = steps.groupBy(*groups, "at.share", "at.step").agg(F.count(F.lit(1)).alias("rows"))
    # One row per step, of which the grid has some thousands at most.
    each = Window.partitionBy(*groups, "share")
    summed = sketch.withColumns({
        "below": F.sum("rows").over(each.orderBy("step")), "all": F.sum("rows").over(each),
        "value": F.when(F.col("step") < 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(GRID_STEP), F.col("step")))})
    at = lambda s, q: F.min(F.when((F.col("share") == s) & (F.col("below") >= q * F.col("all")), F.col("value")))
    return summed.groupBy(*groups).agg(*[
        (at(s, 0.75) + F.greatest(FENCE * (at(s, 0.75) - at(s, 0.25)), F.lit(least))).alias(f"{s}_limit")
        for s, least in SHARES.items()])


def judge_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")
) -> DataFrame:
    """Measures and verdict per document.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of their words in
    repeated windows. The others take part in their group's sketches, and ``kept`` says that none
    of their shares is above the group's limit. Nulls in a grouping column form a group of their
    own. Repeated rows are judged one by one, and an empty table gives an empty result.
    """
    named = docs.select(
        F.col(key), F.col(text), *[F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"group{i}")
                                   for i, g in enumerate(groups)])
    by = [f"group{i}" for i in range(len(groups))]
    measures = text_measures(named, key, text, carry=tuple(by))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))
    # The texts are read once; the sketches and the verdicts both start from the written counts.
    shares = stage(_shares(measures.withColumn("base_failed", failed)), "quality-measures")
    limits = adaptive_limits(shares.where(~F.col("base_failed")), by)
    usual = F.lit(True)
    for s in SHARES:
        usual = usual & (F.col(s) <= F.col(f"{s}_limit"))
    return shares.join(limits, by, "left").select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
        *SHARES, *[f"{s}_limit" for s in SHARES])

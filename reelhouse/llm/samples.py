"""Bounded samples of labelled texts to train small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 1 << 18  # bytes of a text to train on, at most

def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, allowed: Column | None = None,
    key: str = "doc_id", text: str = "text", longest: int = LONGEST,
) -> list[tuple[bytes, int]]:
    """At most ``per_class`` (text, label) pairs with each of the labels 0 and 1.

    The rows are chosen by a hash of their key, so that every run trains on the same ones.
    Texts of more than ``longest`` bytes are not trained on, which bounds what the sample holds.
    """
    usable = labels.where(allowed) if allowed is not None else labels
    usable = usable.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(label).alias("__label"))
    order = F.xxhash64(F.col("__key").cast("string"))
    chosen = [usable.where(F.col("__label") == x).orderBy(order, "__key").limit(per_class) for x in (0, 1)]
    both = F.broadcast(chosen[0].union(chosen[1]))  # 2 * per_class rows at most
    rows = docs.where(F.octet_length(text) <= longest).join(both, F.col(key) == F.col("__key")).select(
        F.encode(F.col(text), "UTF-8").alias("text"), "__label", "__key").collect()
    return [(bytes(r.text), int(r["__label"])) for r in sorted(rows, key=lambda r: (r["__key"], r.text))]

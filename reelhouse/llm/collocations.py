"""Words that stand together more often than chance: collocations of two and three words.

Phrases are counted as stripes. A prefix (nothing, a word or a pair of words) keys a counter of the
words that follow it. Every task builds stripes from its own texts and sends them, packed, to be merged
elementwise. A merged entry is a phrase's count, which is also the total of the stripe one level deeper,
and a stripe's largest entry tells whether a longer phrase takes its prefix's place.

A common prefix has a long stripe ("of the" can be followed by most nouns), so stripes travel in slices by
next word, each to a bucket of its own. Only phrases that are frequent enough leave a bucket, and
everything after that works on those few rows.

Words and pairs are told apart by 64-bit hashes while they are counted; only words carry their spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_bytes, text_portions
from reelhouse.llm.words import Words, mix, ranges, split_words
from reelhouse.session import stage

PORTION_BYTES = 2 << 20
WORDS_AT_ONCE = 1 << 19
LONGEST = 3
SHARES = 64
BUCKET_BYTES = 8 << 20
NO_PREFIX = np.uint64(0)

# A-Z in lower case; a tab separates words; these characters end a piece, here as a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")

PACKED = "bucket int, lang string, level int, prefix binary, next binary, count binary, spelling binary"
COUNTED = "lang string, level int, prefix long, next long, id long, count long, word string"


def phrase_id(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One 64-bit number for a prefix and the word after it."""
    return mix(prefix * np.uint64(0xD6E8FEB86659FD93) + following)


@dataclass
class Stripes:
    """Entries of many stripes: how often the word ``next`` follows ``prefix``, one per distinct phrase."""

    prefix: np.ndarray
    next: np.ndarray
    id: np.ndarray
    count: np.ndarray
    spelling: Words | None = None


def _spelled(words: Words, at: np.ndarray) -> Words:
    """The words at the places ``at``, in that order."""
    size = words.at[at + 1] - words.at[at]
    return Words(words.data[ranges(words.at[at], size)], np.concatenate(([0], np.cumsum(size))), np.array([0, len(at)]))


def merge(prefix: np.ndarray, following: np.ndarray, count: np.ndarray | None, spelling: Words | None = None) -> Stripes:
    """Add up entries of the same phrase. Without ``count`` each stands for one occurrence."""
    ids = phrase_id(prefix, following)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    starts = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    if count is None:
        total = np.diff(np.append(starts, len(ids)))
    else:
        total = np.add.reduceat(count[order], starts) if len(ids) else count
    one = order[starts]
    return Stripes(prefix[one], following[one], ids[starts], total.astype(np.int64), spelling and _spelled(spelling, one))


@dataclass
class Reader:
    """The words of one language's texts, read in portions and turned into stripes from time to time."""

    piece: int = 0
    held: int = 0
    tail: tuple[np.ndarray, np.ndarray] = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    parts: list[tuple[Words, np.ndarray, np.ndarray]] = field(default_factory=list)

    def read(self, data: bytes) -> None:
        """Take in whole words; the last piece goes on in the next call unless ``data`` ends with a break."""
        words = split_words(data.split(b"\n"))
        self.parts.append((words, words.hashes(), words.doc + self.piece))
        self.piece += len(words.first) - 2
        self.held += len(words)

    def stripes(self):
        """The stripes of all words since the last call, one level after the other."""
        hashes = np.concatenate([self.tail[0], *[h for _, h, _ in self.parts]])
        piece = np.concatenate([self.tail[1], *[p for _, _, p in self.parts]])
        data = np.concatenate([w.data for w, _, _ in self.parts])
        size = np.concatenate([np.diff(w.at) for w, _, _ in self.parts])
        words = Words(data, np.concatenate(([0], np.cumsum(size))), np.array([0, len(size)]))
        new = len(self.tail[0])
        keep = max(0, len(hashes) - LONGEST + 1)
        self.tail, self.parts, self.held = (hashes[keep:].copy(), piece[keep:].copy()), [], 0
        yield merge(np.full(len(words), NO_PREFIX), hashes[new:], None, words)
        del data, size, words
        prefix = hashes
        for n in range(1, LONGEST):
            # A phrase is counted when its last word is read, so none is lost or counted twice at a seam.
            last = np.arange(max(n, new), len(hashes))
            last = last[piece[last] == piece[last - n]]
            yield merge(prefix[last - n], hashes[last], None)
            prefix = phrase_id(prefix[:len(hashes) - n], hashes[n:])


def portions(data: bytes, size: int):
    """``data`` in runs of about ``size`` bytes, cut behind a space or line break."""
    at = 0
    while at < len(data):
        near = at + size
        ends = [end for end in (data.find(b" ", near), data.find(b"\n", near)) if end >= 0]
        end = min(ends, default=len(data) - 1) + 1
        yield data[at:end]
        at = end


def _packed(lang: str, level: int, stripes: Stripes, buckets: int):
    """Rows of packed stripe slices, one per bucket."""
    bucket = (stripes.id % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    count = np.minimum(stripes.count, 255).astype(np.uint8)
    for a, b in zip(cuts, cuts[1:], strict=False):
        at = order[a:b]
        # Counts take one byte each; the few that need more follow as (place, count).
        large = np.flatnonzero(count[at] == 255)
        more = np.stack((large, stripes.count[at[large]]), axis=1)
        yield (int(bucket[at[0]]), lang, level, stripes.prefix[at].tobytes() if level else b"", stripes.next[at].tobytes(),
               count[at].tobytes() + more.tobytes(),
               _spelled(stripes.spelling, at).data.tobytes() if stripes.spelling else None)


def _unpacked(nexts: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    following = np.frombuffer(nexts, np.uint64)
    count = np.frombuffer(counts, np.uint8, len(following)).astype(np.int64)
    more = np.frombuffer(counts[len(following):], np.int64).reshape(-1, 2)
    count[more[:, 0]] = more[:, 1]
    return following, count


def _schema(spec: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in spec.split(", "))])


def count_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text", unknown: str = "und") -> DataFrame:
    """All phrases of up to three words that occur ``least`` times or more in a language.

    Returns ``lang`` (null: ``unknown``), ``level`` (words in the prefix), ``prefix`` (a word's hash or a pair's
    ``id``), ``next`` (the last word's hash), ``id``, ``count``, and ``word``, the spelling of single words. Rows
    of level -1 count all word occurrences, those of rare words included; there is one per bucket.
    """
    buckets = max(1, -(-text_bytes(docs, text) // BUCKET_BYTES))
    packed, counted = _schema(PACKED), _schema(COUNTED)

    def build(batches):
        readers: dict[str, Reader] = {}

        def send(name):
            for level, stripes in enumerate(readers[name].stripes() if readers[name].held else []):
                if len(stripes.id):
                    columns = zip(*_packed(name, level, stripes, buckets), strict=True)
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, packed, strict=True)], schema=packed)

        for batch in batches:
            for langs, texts in text_portions(batch.column(0).to_pylist(), batch.column(1).to_pylist(), PORTION_BYTES):
                for name in dict.fromkeys(langs):
                    reader = readers.setdefault(name, Reader())
                    data = b"".join(t + b"\n" for t, of in zip(texts, langs, strict=True) if of == name).translate(PLAIN)
                    for portion in portions(data, PORTION_BYTES):
                        reader.read(portion)
                        if reader.held > WORDS_AT_ONCE:
                            yield from send(name)
                while sum(r.held for r in readers.values()) > WORDS_AT_ONCE:
                    yield from send(max(readers, key=lambda name: readers[name].held))
        for name in readers:
            yield from send(name)

    def merge_slices(key: tuple, table: pa.Table) -> pa.Table:
        _, name, level = [k.as_py() for k in key]
        slices = [table.column(c).to_pylist() for c in ("prefix", "next", "count", "spelling")]
        following, count = zip(*[_unpacked(n, c) for n, c in zip(slices[1], slices[2], strict=True)], strict=True)
        following, count = np.concatenate(following), np.concatenate(count)
        prefix = np.frombuffer(b"".join(slices[0]), np.uint64) if level else np.full(len(following), NO_PREFIX)
        merged = merge(prefix, following, count, None if level else split_words([b"".join(slices[3])]))
        often = np.flatnonzero(merged.count >= least)
        found = [merged.prefix[often], merged.next[often], merged.id[often]]
        columns = [*[pa.array(c.view(np.int64)) for c in found], pa.array(merged.count[often])]
        rows = [pa.array([name] * len(often), pa.string()), pa.array([level] * len(often), pa.int32()), *columns]
        if level:
            return pa.Table.from_arrays([*rows, pa.nulls(len(often), pa.string())], schema=counted)
        spelled = _spelled(merged.spelling, often).data.tobytes().decode().split(" ")[:-1]
        total = pa.table([[name], [-1], [0], [0], [0], [int(count.sum())], [None]], schema=counted)
        return pa.concat_tables([pa.Table.from_arrays([*rows, pa.array(spelled, pa.string())], schema=counted), total])

    read = docs.select(F.coalesce(F.col(lang), F.lit(unknown)), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))
    return read.mapInArrow(build, PACKED).groupBy("bucket", "lang", "level").applyInArrow(merge_slices, COUNTED)


def _score(a: str, left: str, right: str) -> str:
    """SQL for floor(1000000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right})"


def collocations(
    docs: DataFrame, least: int = 10, most: int = 2000, replaced: int = 50, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """Each language's ``most`` closely bound phrases of two and three words.

    Texts are lower-cased (A-Z only) and split into pieces at line breaks and ``.,;:!?``; a phrase lies within one
    piece and occurs ``least`` times or more. It is cut in two where its parts bind least: ``a`` counts the phrase, ``l``
    and ``r`` its parts, and ``score`` is floor(1000000 a a / (l r)). A phrase inside a longer one that has at
    least ``replaced`` percent of its occurrences is left out. Returns ``lang`` (null: ``und``), ``rank`` (by score,
    then ``a``, then spelling), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and ``score``.

    Null and empty texts have no phrases, repeated rows count each time, other columns are ignored, and an
    empty table gives an empty result.
    """
    counted = stage(count_phrases(docs, least, lang, text), "phrase-counts")
    words = counted.where("level = 0").select("lang", "next", "word", "count")
    first = words.select("lang", F.col("next").alias("prefix"), F.col("word").alias("word1"), F.col("count").alias("l"))
    second = words.select("lang", "next", F.col("word").alias("word2"), F.col("count").alias("r"))
    pairs = stage(
        counted.where("level = 1").select("lang", "prefix", "next", "id", F.col("count").alias("a"))
        .join(first, ["lang", "prefix"]).join(second, ["lang", "next"]), "word-pairs")

    # A triple is two overlapping pairs, which bring the counts of all its parts.
    triples = (
        counted.where("level = 2").select("lang", "prefix", F.col("next").alias("last"), F.col("count").alias("a"))
        .join(pairs.select("lang", F.col("id").alias("prefix"), F.col("next").alias("middle"), "word1",
                           F.col("l").alias("first"), F.col("a").alias("first_two")), ["lang", "prefix"])
        .join(pairs.select("lang", F.col("prefix").alias("middle"), F.col("next").alias("last"), F.col("id").alias("suffix"),
                           F.concat_ws(" ", "word1", "word2").alias("rest"), F.col("a").alias("last_two"),
                           F.col("r").alias("third")), ["lang", "middle", "last"])
    )
    longer = (
        triples.select("lang", F.explode(F.array("prefix", "suffix")).alias("id"), "a")
        .groupBy("lang", "id").agg(F.max("a").alias("longer"))
    )
    two = (
        pairs.join(longer, ["lang", "id"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < replaced * F.col("a")))
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", "l", "r",
                F.expr(_score("a", "l", "r")).alias("score"))
    )
    cuts = F.least(
        F.struct(F.expr(_score("a", "first", "last_two")).alias("score"), F.lit(1).alias("k"),
                 F.col("first").alias("l"), F.col("last_two").alias("r")),
        F.struct(F.expr(_score("a", "first_two", "third")).alias("score"), F.lit(2).alias("k"),
                 F.col("first_two").alias("l"), F.col("third").alias("r")),
    )
    three = triples.select("lang", F.concat_ws(" ", "word1", "rest").alias("phrase"), "a", cuts.alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Ranking shares of a language first leaves a bounded number of rows to rank in one task.
    order, share = [F.desc("score"), F.desc("a"), F.col("phrase")], F.pmod(F.hash("phrase"), F.lit(SHARES))
    best = Window.partitionBy("lang").orderBy(*order)
    found = two.unionByName(three).withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    total = counted.where("level = -1").groupBy("lang").agg(F.sum("count").alias("n"))
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        .join(total, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )

"""Benchmark items that stand in training documents, found with BM25 and checked word by word.

The benchmark's items form a small inverted index. Every passage of the corpus is a query against
it, and block-max WAND returns all items that score at least half of what they score against
themselves: each list of items knows its highest impact, overall and per block of items. A passage moves
its lists from pivot to pivot, the first block at which the lists' highest impacts can add up to the
threshold, and looks at a block's items only if the highest impacts of that very block suffice.
A hit counts as a leak when a stretch of about the item's length holds at least half of the item's
question and of its answer.

Items are searched in groups of similar length, each with passages of a size that fits it, and the rarity
of words is counted over the whole benchmark. A leak's score therefore depends neither on how the index is
split nor on how long other items are.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_bytes, text_portions
from reelhouse.llm.words import Words, ranges, split_words, window_hashes
from reelhouse.session import stage

THRESHOLD = 0.5
OVERLAP = 0.5
SHINGLE = 5
ITEMS_PER_BLOCK = 8
SHORTEST_STRETCH = 32
K1, B = 1.2, 0.75
# Sums of impacts that differ only by the order of adding count as equal.
_ROUNDING = 1e-9
# Words are compared in lower case and without ASCII punctuation, which often sticks to them.
_PLAIN = bytes(c | 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
# A benchmark of more text than this is indexed in several parts, each a pass over the corpus.
INDEX_BYTES = 8 << 20
PORTION_BYTES = 1 << 20


def plain_words(texts: list[bytes | None]) -> Words:
    return split_words([(t or b"").translate(_PLAIN) for t in texts])


def question_and_answer(text: str | None) -> tuple[str, str]:
    """An item's last sentence is its answer. An item of one sentence is both at once.

    Sentences without a word, such as a lone sign, belong to the one before, so that both parts can be found.
    """
    parts = re.split(r"(?<=[.?!:])\s+", (text or "").strip())
    worded = [i for i, part in enumerate(parts) if part.encode().translate(_PLAIN).split()]
    if len(worded) < 2:
        return " ".join(parts), " ".join(parts)
    return " ".join(parts[:worded[-1]]), " ".join(parts[worded[-1]:])


def stretch_of(words: int) -> int:
    """The number of consecutive words in which an item of ``words`` words must be found."""
    return max(SHORTEST_STRETCH, 1 << (max(words, 1) - 1).bit_length())


class Rarity:
    """How rare words are in the whole benchmark of ``items`` items with ``mean_words`` words each."""

    def __init__(self, items: int, mean_words: float, terms: np.ndarray, held_by: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.mean_words = terms[order], mean_words
        self.weights = np.log(1 + (items - held_by[order] + 0.5) / (held_by[order] + 0.5))

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        return self.weights[np.searchsorted(self.terms, terms)]


class Group:
    """The inverted index of items that are looked for in stretches of the same length.

    Items are numbered so that ``ITEMS_PER_BLOCK`` neighbours form a block. ``key`` holds ``term * blocks +
    block`` for every block in which a term occurs, in order, and ``high`` the highest impact there.
    """

    def __init__(self, items: list[tuple[int, str, str]], stretch: int, rarity: Rarity):
        # Items in the same language stand close together, which keeps their blocks' bounds tight.
        items = sorted(items, key=lambda item: min(item[1].lower().split() or [""], key=len))
        self.stretch, self.size = stretch, len(items)
        self.ids = [i for i, _, _ in items]
        self.questions = [self.parts(q, SHINGLE) for _, q, _ in items]
        self.answers = [self.parts(a, 1) for _, _, a in items]
        words = plain_words([(q if q == a else f"{q} {a}").encode() for _, q, a in items])
        self.vocabulary, term = np.unique(words.hashes(), return_inverse=True)
        entry, times = np.unique(term * self.size + words.doc, return_counts=True)
        term, self.item = entry // self.size, entry % self.size
        length = words.counts[self.item] / rarity.mean_words
        impact = rarity(self.vocabulary)[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length))
        self.impact = impact / np.bincount(self.item, impact, self.size)[self.item]
        self.blocks = -(-self.size // ITEMS_PER_BLOCK)
        self.key, self.entry = np.unique(term * self.blocks + self.item // ITEMS_PER_BLOCK, return_index=True)
        self.entries = np.diff(self.entry, append=len(self.item))
        self.high = np.maximum.reduceat(self.impact, self.entry)
        self.first = np.searchsorted(self.key, np.arange(len(self.vocabulary) + 1) * self.blocks)
        self.highest = np.maximum.reduceat(self.high, self.first[:-1])

    @staticmethod
    def parts(text: str, size: int) -> tuple[int, np.ndarray]:
        """Distinct shingles of ``size`` words, or the words of a text too short for one."""
        hashes = plain_words([text.encode()]).hashes()
        size = size if len(hashes) >= size else 1
        return size, np.unique(window_hashes(hashes, size))

    def retrieve(self, query: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (query, item, score) at or above the threshold; the inputs are distinct pairs.

        All queries move at once: each turn takes every query to its next pivot.
        """
        least = THRESHOLD - _ROUNDING
        at, hits = self.first[term], []
        while len(query):
            block = self.key[at] - term * self.blocks
            order = np.argsort(query * self.blocks + block)
            query, term, at, block = query[order], term[order], at[order], block[order]
            new = np.diff(query, prepend=-1) != 0
            number = np.cumsum(new) - 1
            reach = np.cumsum(self.highest[term])
            reach -= (reach - self.highest[term])[new][number]
            enough = np.flatnonzero(reach >= least)
            pivot = np.full(number[-1] + 1, self.blocks)
            np.minimum.at(pivot, number[enough], block[enough])
            going = pivot[number] < self.blocks  # the others' lists can't add up to the threshold any more
            query, term, at, number = query[going], term[going], at[going], number[going]
            target = term * self.blocks + pivot[number]
            behind = self.key[at] < target
            at[behind] = np.searchsorted(self.key, target[behind])
            here = self.key[np.minimum(at, len(self.key) - 1)] == target
            bound = np.bincount(number[here], self.high[at[here]], len(pivot))
            hit = here & (bound[number] >= least)
            hits.append((query[hit], at[hit]))
            at = at + here
            left = at < self.first[term + 1]
            query, term, at = query[left], term[left], at[left]
        if not hits:
            return query, query, query
        query, at = (np.concatenate(part) for part in zip(*hits, strict=True))
        entry = ranges(self.entry[at], self.entries[at])
        pair, inverse = np.unique(np.repeat(query, self.entries[at]) * self.size + self.item[entry], return_inverse=True)
        score = np.bincount(inverse, self.impact[entry], len(pair))
        found = score >= least
        return pair[found] // self.size, pair[found] % self.size, score[found]

    def overlaps(self, passage: np.ndarray, item: int) -> tuple[float, float] | None:
        """The shares of the item's question and answer in the passage's best stretch, if both suffice."""
        marks = []
        for size, part in (self.questions[item], self.answers[item]):
            seen = window_hashes(passage, size)
            name = np.minimum(np.searchsorted(part, seen), len(part) - 1)
            start = np.flatnonzero(part[name] == seen)
            if len(np.unique(name[start])) < OVERLAP * len(part):
                return None
            marks.append((start.tolist(), name[start].tolist(), size, len(part), Counter(), [0, 0]))
        best = None
        for end in sorted({s + size for start, _, size, *_ in marks for s in start}):
            shares = []
            for start, name, size, total, held, span in marks:
                while span[1] < len(start) and start[span[1]] + size <= end:
                    held[name[span[1]]] += 1
                    span[1] += 1
                while span[0] < span[1] and start[span[0]] < end - self.stretch:
                    held[name[span[0]]] -= 1
                    if not held[name[span[0]]]:
                        del held[name[span[0]]]
                    span[0] += 1
                shares.append(len(held) / total)
            if min(shares) >= OVERLAP and (best is None or sum(shares) > sum(best)):
                best = tuple(shares)
        return best

    def leaks(self, words: Words, hashes: np.ndarray):
        """(text, item id, score, question overlap, answer overlap) for every passage with a leak.

        A passage is two cells of a stretch each, so that one of them holds any stretch whole.
        """
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == hashes)
        doc, term, terms = words.doc[known], at[known], len(self.vocabulary)
        cells = -(-words.counts // self.stretch)
        first_cell = np.cumsum(cells) - cells
        cell = first_cell[doc] + (known - words.first[doc]) // self.stretch
        earlier = cell > first_cell[doc]
        pairs = np.sort(np.concatenate((cell * terms + term, (cell[earlier] - 1) * terms + term[earlier])))
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        for q, item, score in zip(*self.retrieve(pairs // terms, pairs % terms), strict=True):
            d = int(np.searchsorted(first_cell, q, "right")) - 1
            start = words.first[d] + (q - first_cell[d]) * self.stretch
            shares = self.overlaps(hashes[start:min(start + 2 * self.stretch, words.first[d + 1])], item)
            if shares:
                yield d, self.ids[item], round(float(score), 6), *shares


class ItemIndex:
    """Benchmark items (id, question, answer), grouped by length; items without words match nothing."""

    def __init__(self, items: list[tuple[int, str, str]], rarity: Rarity):
        groups: dict[int, list] = {}
        for item in items:
            words = len(plain_words([(item[1] if item[1] == item[2] else f"{item[1]} {item[2]}").encode()]))
            if words:
                groups.setdefault(stretch_of(words), []).append(item)
        self.groups = [Group(held, stretch, rarity) for stretch, held in sorted(groups.items())]

    def leaks(self, texts: list[bytes | None]) -> list[tuple[int, int, float, float, float]]:
        """(text, item id, score, question overlap, answer overlap) of every leak in ``texts``."""
        words = plain_words(texts)
        hashes = words.hashes()
        best: dict[tuple[int, int], tuple] = {}
        for group in self.groups if len(words) else ():
            for d, item, *found in group.leaks(words, hashes):
                best[d, item] = max(best.get((d, item), (0.0,)), tuple(found))
        return [(*key, *found) for key, found in best.items()]


def _item_words(batches):
    """(part, word, occurrences) of every item."""
    for batch in batches:
        words = plain_words(batch.column(1).to_pylist())
        hashes, doc = words.hashes().view(np.int64), words.doc
        order = np.lexsort((hashes, doc))
        hashes, doc = hashes[order], doc[order]
        new = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(hashes, prepend=0) != 0))
        part = batch.column(0).to_numpy(zero_copy_only=False)[doc[new]] if len(new) else []
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(hashes[new], pa.int64()),
             pa.array(np.diff(new, append=len(doc)), pa.int64())], ["part", "term", "times"])


def item_indexes(items: DataFrame, parts: int):
    """An index for each of ``parts`` parts of the benchmark's (id, text) rows, all with the same word rarity."""
    items = items.withColumn("part", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    counts = items.select("part", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        _item_words, "part int, term long, times long").groupBy("part", "term").agg(
        F.count(F.lit(1)).alias("items"), F.sum("times").alias("times"))
    # A word's parts are few: at most as many as there are indexes.
    terms = stage(counts.groupBy("term").agg(
        F.sum("items").alias("held_by"), F.sum("times").alias("times"), F.collect_list("part").alias("parts")), "benchmark-words")
    total = items.count()
    mean_words = (terms.agg(F.sum("times")).first()[0] or 0) / max(total, 1)
    for part in range(parts):
        held = terms.where(F.array_contains("parts", part)).select("term", "held_by").toArrow()
        rarity = Rarity(total, mean_words, held["term"].to_numpy().view(np.uint64), held["held_by"].to_numpy())
        rows = items.where(F.col("part") == part).collect()
        yield ItemIndex([(r.id, *question_and_answer(r.text)) for r in rows], rarity)


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``score`` (BM25 as a share of the item's score against itself),
    ``question_overlap`` (shared five-word shingles) and ``answer_overlap`` (shared words). Null, blank and
    short texts are searched like others; blank items match nothing, nor do rows with a null id.
    Repeated documents give repeated rows; an item that the benchmark repeats counts once.
    """
    rows = items.where(F.col(item_key).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).distinct()
    parts = max(1, -(-text_bytes(rows) // index_bytes))
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), F.encode(F.col(text), "UTF-8"))
    found = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()),
                       ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])
    out = None
    for held in item_indexes(rows, parts):
        index = docs.sparkSession.sparkContext.broadcast(held)

        def search(batches, index=index):
            for batch in batches:
                for ids, texts in text_portions(batch.column(0).to_pylist(), batch.column(1).to_pylist(), PORTION_BYTES):
                    yield pa.RecordBatch.from_pylist([
                        {"doc_id": ids[d], "item_id": item, "score": s, "question_overlap": q, "answer_overlap": a}
                        for d, item, s, q, a in index.value.leaks(texts)], schema=found)

        leaks = texts.mapInArrow(
            search, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        out = leaks if out is None else out.union(leaks)
    return out


def drop_leaked_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null id stay."""
    leaked = find_leaks(docs, items, key, text).select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaked, F.col(key) == F.col("__leaked"), "left_anti")

"""Removal of word sequences that an earlier document holds too.

Every 13 consecutive words form a window. A window's minimiser is the smallest hash of three words
in it; neighbouring windows mostly share one and travel together, as one packed string, to the
bucket their minimiser names. There, sorting brings equal windows together and finds the smallest
document that has each. The answers go back to the documents' blocks, which cut the words covered by
windows that started in an earlier document.

A block sends each distinct string once, with the smallest document that has it, so a passage that
a third of the corpus shares is one small entry per block. Windows that reach beyond such a passage
into each document's own text are all different but share its minimiser. Minimisers are therefore
counted first, and where too many strings would meet, every window travels alone to a bucket that
its own hash names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import BLOCK_BYTES, into_blocks, text_bytes, text_portions
from reelhouse.llm.words import Words, ranges, smallest_in_window, split_words, window_hashes

WINDOW = 13
SEED = 3
CELLS = 16  # classes of minimisers in a bucket
STRING_BYTES = 32  # text per string on average: a block of text has about one string for so many bytes
PORTION_BYTES = 1 << 20
_LATE = np.uint64(1 << 63)
_NO_ID = 2**63 - 1


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, count * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def minimisers(words: Words) -> np.ndarray:
    """The smallest three-word hash in every window, long words first, as common ones are short."""
    seeds = window_hashes(words.hashes(), SEED) | _LATE
    wide = words.at[SEED:] - words.at[:-SEED] >= 5 * SEED
    seeds[wide] &= ~_LATE
    return smallest_in_window(seeds, WINDOW - SEED + 1)


def run_starts(words: Words, starts: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether a window begins a run of consecutive windows of one document with one minimiser."""
    new = np.ones(len(starts), bool)
    doc = words.doc[starts]
    new[1:] = (low[1:] != low[:-1]) | (starts[1:] != starts[:-1] + 1) | (doc[1:] != doc[:-1])
    return new


def frequent_cells(docs: DataFrame, text: str, buckets: int, most: int, size: int) -> DataFrame:
    """(cell, strings) of the classes of minimisers that many of a task's strings share.

    A task leaves out classes with fewer strings than its share of ``most / 2``, by its part of the ``size``
    bytes of text. All tasks together so leave out at most ``most / 2`` strings of a class.
    """
    cells = CELLS * buckets

    def count(batches):
        strings, seen = np.zeros(cells, np.int64), 0
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for _, some in text_portions(texts, texts, PORTION_BYTES):
                words = split_words(some)
                starts = words.starts_of(WINDOW)
                low = minimisers(words)[starts]
                cell = low[run_starts(words, starts, low)] % np.uint64(cells)
                strings += np.bincount(cell.astype(np.int64), minlength=cells)
                seen += sum(len(t or b"") for t in some)
        found = np.flatnonzero(strings > most / 2 * (seen / max(size, 1)))
        yield pa.record_batch({"cell": found, "strings": strings[found]})

    return docs.select(F.encode(F.col(text), "UTF-8").alias("text")).mapInArrow(count, "cell long, strings long")


def crowded_cells(docs: DataFrame, text: str, buckets: int, most: int, size: int | None = None) -> np.ndarray:
    """The classes of minimisers that more than ``most`` strings of the whole corpus share.

    Some with more than half as many may be among them. There are at most twice as many as the corpus has
    strings, divided by ``most``: about two per block. ``size`` is what :func:`text_bytes` gives, if known.
    """
    counts = frequent_cells(docs, text, buckets, most, text_bytes(docs, text) if size is None else size)
    crowded = counts.groupBy("cell").agg(F.sum("strings").alias("strings")).where(F.col("strings") > most / 2)
    return np.sort(np.array([r.cell for r in crowded.select("cell").collect()], np.int64))


class Block:
    """A block's documents by id, and its distinct packed strings by bucket."""

    def __init__(self, table: pa.Table, buckets: int, crowded: np.ndarray):
        ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
        texts = table.column("text").to_pylist()
        order = sorted(range(len(texts)), key=lambda i: (ids[i], texts[i] or b""))
        self.ids = ids[order]
        self.words = split_words([texts[i] for i in order])
        self.starts = self.words.starts_of(WINDOW)
        self.find_runs(buckets, crowded)

    def find_runs(self, buckets: int, crowded: np.ndarray) -> None:
        starts, doc = self.starts, self.words.doc
        low = minimisers(self.words)[starts]
        new, goes_to = run_starts(self.words, starts, low), low
        if len(crowded):
            alone = np.isin((low % np.uint64(CELLS * buckets)).astype(np.int64), crowded)
            new |= alone
            goes_to = np.where(alone, window_hashes(self.words.hashes(), WINDOW)[starts], low)
        runs = np.flatnonzero(new)
        self.windows = np.diff(np.append(runs, len(starts)))  # of each run
        first, length = starts[runs], self.windows + WINDOW - 1
        text = self.words.arrow().take(pa.array(ranges(first, length)))
        ends = np.concatenate(([0], np.cumsum(length)))
        offsets = np.frombuffer(text.buffers()[1], np.int64)[:ends[-1] + 1][ends]
        strings = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(runs), [None, pa.py_buffer(offsets), text.buffers()[2]]).dictionary_encode()
        code = strings.indices.to_numpy()
        _, at = np.unique(code, return_index=True)  # where each string stands first, in its smallest document
        bucket = (goes_to[runs][at] % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.argsort(bucket, kind="stable")
        self.bucket, self.length = bucket[by_bucket], length[at][by_bucket]
        self.owner = self.ids[doc[first[at]]][by_bucket]
        self.strings = strings.dictionary.take(pa.array(by_bucket))
        place = np.empty(len(at), np.int64)
        place[by_bucket] = np.arange(len(at))
        self.string_of_run = place[code]

    def buckets(self) -> list[tuple[int, int, int]]:
        """(bucket, first string, end) of each bucket that gets strings."""
        edges = np.flatnonzero(np.diff(self.bucket, prepend=-1, append=-1))
        return [(int(self.bucket[a]), int(a), int(b)) for a, b in zip(edges[:-1], edges[1:], strict=True)]

    def message(self, bucket: int, a: int, b: int) -> dict:
        part = self.strings[a:b]
        at = np.frombuffer(part.buffers()[1], np.int64)
        at = at[part.offset:part.offset + b - a + 1]
        data = np.frombuffer(part.buffers()[2], np.uint8)[at[0]:at[-1]]
        return {
            "bucket": bucket, "strings": b - a, "size": len(data), "text": _packed(data),
            "lengths": _packed(self.length[a:b].astype(np.int32)), "owners": _packed(self.owner[a:b])}

    def earlier(self, answers: pa.Table) -> np.ndarray:
        """Per window of ``starts``: the smallest document in which its words start a window."""
        windows = self.length - WINDOW + 1
        at = np.concatenate(([0], np.cumsum(windows)))
        found = np.repeat(self.owner, windows)
        spans = {bucket: (a, b) for bucket, a, b in self.buckets()}
        for row in answers.to_pylist():
            a, b = spans[row["bucket"]]
            found[at[a]:at[b]] -= _unpacked(row["back"], at[b] - at[a], np.int64)
        return found[ranges(at[self.string_of_run], self.windows)]


def first_documents(table: pa.Table) -> list[bytes | None]:
    """For each message in a bucket: how far back the first document of each of its windows lies.

    None where no window has an earlier document than the one it was sent with.
    """
    rows = table.select(["strings", "size", "text", "lengths", "owners"]).to_pylist()
    text = b"".join(pa.decompress(r["text"], r["size"], "zstd", asbytes=True) for r in rows)
    length = np.concatenate([_unpacked(r["lengths"], r["strings"], np.int32) for r in rows]).astype(np.int64)
    owner = np.concatenate([_unpacked(r["owners"], r["strings"], np.int64) for r in rows])
    words = split_words([text])
    word = words.arrow().dictionary_encode().indices.to_numpy()
    windows = length - WINDOW + 1
    starts = ranges(np.concatenate(([0], np.cumsum(length)[:-1])), windows)
    doc = np.repeat(owner, windows)
    mixed = window_hashes(words.hashes(), WINDOW)[starts]

    def same_as_before(order: np.ndarray) -> np.ndarray:
        a, b = starts[order[1:]], starts[order[:-1]]
        same = mixed[order[1:]] == mixed[order[:-1]]
        at = np.flatnonzero(same)
        for k in range(WINDOW):
            same[at] &= word[a[at] + k] == word[b[at] + k]
        return np.concatenate(([False], same))

    order = np.argsort(mixed, kind="stable")
    same = same_as_before(order)
    if (~same[1:] & (mixed[order[1:]] == mixed[order[:-1]])).any():  # different windows, equal hashes
        order = np.lexsort([*(word[starts + k] for k in range(WINDOW)), mixed])
        same = same_as_before(order)
    groups = np.flatnonzero(~same)
    first = np.empty(len(order), np.int64)
    if len(order):
        first[order] = np.repeat(
            np.minimum.reduceat(doc[order], groups), np.diff(np.append(groups, len(order))))
    back = doc - first
    ends = np.cumsum([0, *(r["strings"] for r in rows)])
    at = np.concatenate(([0], np.cumsum(windows)))[ends]
    parts = [back[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    return [_packed(p) if p.any() else None for p in parts]


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every document without the words that repeat a 13-word sequence of an earlier document.

    Returns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and
    ``n_removed``. Windows are judged on the input, and a sequence that only repeats within one
    document stays. Null, blank and short texts have no window and lose nothing. ``key`` holds whole
    numbers; a null one counts as later than all others. Repeated rows share their id and so don't
    remove each other.
    """
    size = text_bytes(docs, text)
    buckets = blocks = max(1, -(-size // block_bytes))
    parts = into_blocks(docs, blocks, key, text)
    crowded = crowded_cells(docs, text, buckets, block_bytes // STRING_BYTES, size)

    def send(table: pa.Table) -> pa.Table:
        block = Block(table, buckets, crowded)
        number = table.column("block")[0].as_py()
        return pa.Table.from_pylist(
            [block.message(*b) | {"block": number} for b in block.buckets()], schema=sent)

    def answer(table: pa.Table) -> pa.Table:
        found = table.select(["block", "bucket"]).append_column("back", pa.array(first_documents(table), pa.binary()))
        return found.filter(found.column("back").is_valid())

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return kept.empty_table()
        block = Block(table, buckets, crowded)
        words = block.words
        later = block.starts[block.earlier(answers) < block.ids[words.doc[block.starts]]]
        change = np.zeros(len(words) + WINDOW, np.int32)
        change[later] += 1
        change[later + WINDOW] -= 1
        keep = np.cumsum(change)[:len(words)] <= 0
        left = np.concatenate(([0], np.cumsum(keep)))[words.first]
        text = words.arrow().filter(pa.array(keep))
        at = np.frombuffer(text.buffers()[1], np.int64) if len(text) else np.zeros(1, np.int64)
        data = memoryview(text.buffers()[2]) if len(text) else memoryview(b"")
        texts = [str(data[at[a]:max(at[a], at[b] - 1)], "utf-8") for a, b in zip(left[:-1], left[1:], strict=True)]
        return pa.table({
            "doc_id": pa.array(block.ids, mask=block.ids == _NO_ID), "text": pa.array(texts, pa.string()),
            "n_words": words.counts, "n_removed": words.counts - np.diff(left)}, schema=kept)

    sent = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("strings", pa.int32()), ("size", pa.int64()),
                      ("text", pa.binary()), ("lengths", pa.binary()), ("owners", pa.binary())])
    kept = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
    answers = (
        parts.groupBy("block")
        .applyInArrow(send, "block int, bucket int, strings int, size long, text binary, lengths binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(answer, "block int, bucket int, back binary")
    )
    return parts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")

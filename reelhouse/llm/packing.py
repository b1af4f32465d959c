"""Packing of tokenized documents into training sequences of a fixed length, with little padding.

Documents longer than a sequence are cut into full pieces and a rest. Each task then packs its share
of the pieces with bounded-space best fit: a fixed number of sequences is open at a time, a bitset
keyed by free space finds the one that a piece fills best, and when a new one is needed and all are
taken, the fullest closes first. Pieces arrive in waves, each longest first, so that short ones fill
the gaps before a sequence has to close.
"""

from __future__ import annotations

from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_portions
from reelhouse.llm.words import ranges, split_words
from reelhouse.session import stage

OPEN_SEQUENCES = 1024
PIECES_PER_TASK = 1 << 17
PIECES_PER_WAVE = 4 * OPEN_SEQUENCES
TEXT_BYTES = 2 << 20
KNOWN_WORDS = 1_500_000
WORDS_AT_ONCE = 10_000


class WordTokens:
    """Token ids by word, for tokenizers that never merge across white space.

    Each distinct word is encoded once and remembered by its hash, up to a fixed number of words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes
        self.begin = np.zeros(0, np.int32)
        self.size = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        coded = []
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = self.tokenizer.encode_batch_fast(words[i:i + WORDS_AT_ONCE], add_special_tokens=False)
            coded += [c.ids for c in some]
        size = np.array([len(c) for c in coded], np.int32)
        begin = len(self.ids) + np.cumsum(size, dtype=np.int32) - size
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, int(size.sum()))))
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.begin, self.size = np.insert(self.begin, at, begin), np.insert(self.size, at, size)

    def encode(self, texts: list[bytes | None], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each followed by the id ``end``, and where each text's ids begin."""
        words = split_words(texts)
        distinct, stands, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > KNOWN_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            data = memoryview(words.data)
            self.learn(distinct[new], [str(data[words.at[i]:words.at[i + 1] - 1], "utf-8") for i in stands[new]])
        entry = np.searchsorted(self.known, distinct)[word]
        lengths = self.size[entry].astype(np.int64)
        first = np.concatenate(([0], np.cumsum(lengths)))[words.first] + np.arange(len(texts) + 1)
        ids = np.full(first[-1], end, np.uint32)
        place = np.arange(lengths.sum()) + np.repeat(words.doc, lengths)
        ids[place] = self.ids[ranges(self.begin[entry].astype(np.int64), lengths)]
        return ids, first


@cache
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``length``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (unsigned 32-bit little-endian). ``tokenizer`` is the path, readable on every executor,
    of a tokenizer file that splits at white space. The id ``end`` closes each document, so that a
    null or empty text is one piece with that id alone. Repeated rows give repeated pieces.
    """
    kept = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                      ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        for batch in batches:
            for names, texts in text_portions(batch.column(0).to_pylist(), batch.column(1).to_pylist(), TEXT_BYTES):
                ids, first = _tokens(tokenizer).encode(texts, end)
                total = np.diff(first)
                pieces = -(-total // length)
                number = ranges(np.zeros(len(pieces), np.int64), pieces)
                start = number * length
                size = np.minimum(np.repeat(total, pieces) - start, length)
                at = np.repeat(first[:-1], pieces) + start
                yield pa.record_batch([
                    pa.array(names, pa.int64()).take(pa.array(np.repeat(np.arange(len(pieces)), pieces))),
                    pa.array(number, pa.int32()), pa.array(start), pa.array(size),
                    pa.array([ids[a:a + n].tobytes() for a, n in zip(at, size, strict=True)], pa.binary()),
                ], schema=kept)

    return docs.select(F.col(key).cast("long"), F.encode(F.col(text), "UTF-8")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """A bounded set of sequences that still have room."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free = 0  # bit f is set if a sequence has room for exactly f more ids
        self.by_free: dict[int, list[int]] = {}
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        at = self.by_free[free]
        sequence = at.pop()
        if not at:
            self.free &= ~(1 << free)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that ``size`` ids fill best, and their offset in it."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.made
            self.made += 1
        left = free - size
        if left:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.length - free


def pack_pieces(pieces: DataFrame, length: int = 2048, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with the columns ``sequence_id`` and ``offset``: where each piece goes.

    Sequences hold ``length`` ids at most, gapless from offset 0. Needs the columns ``doc_id``,
    ``piece`` and ``length``; others pass through. An empty table gives an empty result.
    """
    pieces = stage(pieces, "token-pieces")
    count = pieces.count()
    tasks = max(1, -(-count // PIECES_PER_TASK))
    waves = max(1, round(count / tasks / PIECES_PER_WAVE))
    wave = F.pmod(F.xxhash64("piece", "doc_id"), F.lit(waves))
    names = pieces.columns

    def pack(batches):
        task = TaskContext.get().partitionId() << 40
        sequences = OpenSequences(length, open_sequences)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column(names.index("length")).to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array([task + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*names, "sequence_id", "offset"])

    dealt = pieces.repartition(tasks, "doc_id", "piece").sortWithinPartitions(
        wave, F.desc("length"), "doc_id", "piece")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.mapInArrow(pack, f"{kinds}, sequence_id long, offset long")

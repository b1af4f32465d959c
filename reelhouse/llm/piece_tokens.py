"""SentencePiece encoding and decoding that segments each distinct marked word once.

A SentencePiece model writes every space as a mark in front of the word that follows. If no piece of
the vocabulary holds a mark after another character, no merge ever crosses from one marked word into
the next, and a text's ids are those of its marked words in order. Each task keeps a table of the
words it has seen and joins their ids by position, so only new words reach the library. Words are cut,
told apart and joined as Arrow arrays, so that Python looks each distinct word of a portion up once.
Decoding joins the texts of the pieces. Ids that only have a text together (single bytes) or none of
their own go to the library with the marked word they stand in.
"""

from __future__ import annotations

from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.blocks import text_portions

MARK = "▁"
TEXT_BYTES = 2 << 20
TABLE_BYTES = 32 << 20
ENTRY_BYTES = 200  # what an entry takes besides its characters


class Remembered:
    """Values by key, up to about twice ``TABLE_BYTES``; what was not asked for lately goes first."""

    def __init__(self):
        self.recent: dict = {}
        self.older: dict = {}
        self.held = 0

    def of(self, keys: set, work_out) -> dict:
        """A table that holds all ``keys``; ``work_out`` gives the values of a list of new ones."""
        if self.held > TABLE_BYTES:
            self.recent, self.older, self.held = {}, self.recent, 0
        missing = keys.difference(self.recent)
        again = missing.intersection(self.older)
        new = list(missing - again)
        self.recent.update((key, self.older[key]) for key in again)
        self.recent.update(zip(new, work_out(new), strict=True))
        self.held += sum(map(len, missing)) + ENTRY_BYTES * len(missing)
        return self.recent


def joined(values: pa.Array, order: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """``values[i]`` for every ``i`` of ``order``, one after the other, and where each begins and the last ends."""
    if not len(order):
        return memoryview(b""), np.zeros(1, np.int64)
    taken = values.take(pa.array(order))
    return memoryview(taken.buffers()[2] or b""), np.frombuffer(taken.buffers()[1], np.int64)[:len(order) + 1]


class MarkedWords:
    """The ids of marked words, and the text of runs of ids, for one model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        apart = all(MARK not in piece.lstrip(MARK) for piece in pieces)
        if not apart or self.model.normalize("  a\t b ") != f"{MARK * 3}a\t{MARK}b{MARK}":
            raise ValueError(f"{path}: pieces cross words or white space is changed, so words can't be encoded apart")
        self.marked = np.array([piece.startswith(MARK) for piece in pieces])
        self.only_marks = np.array([piece.strip(MARK) == "" for piece in pieces])
        kinds = (self.model.is_byte, self.model.is_control, self.model.is_unknown, self.model.is_unused)
        self.special = np.array([any(kind(i) for kind in kinds) for i in range(len(pieces))])
        self.pieces = pa.array([piece.replace(MARK, " ").encode() for piece in pieces], pa.large_binary())
        self.ids, self.texts = Remembered(), Remembered()

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        # The library puts a mark in front of what it is given; a lone space is that mark.
        lone = array("i", [self.model.piece_to_id(MARK)])
        coded = self.model.encode([word[1:].decode() for word in words], num_threads=1)
        return [(lone if word == b" " else array("i", ids)).tobytes() for word, ids in zip(words, coded, strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Every text's ids, as 32-bit integers."""
        marked = [(" " + text.replace(MARK, " ")).encode() if text else b"" for text in texts]
        data, first = b"".join(marked), np.cumsum([0, *map(len, marked)])
        begins = np.frombuffer(data, np.uint8) == ord(" ")
        begins[1:] &= ~begins[:-1]
        begins[first[:-1][np.diff(first) > 0]] = True
        at = np.append(np.flatnonzero(begins), len(data))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = self.ids.of(set(distinct), self._encode_words)
        ids, starts = joined(pa.array([known[word] for word in distinct], pa.large_binary()), words.indices.to_numpy())
        cuts = starts[np.searchsorted(at, first)].tolist()
        return [bytes(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]

    def _decode_runs(self, runs: list[bytes]) -> list[bytes]:
        # The library drops the first mark of what it is given; it stands for a space.
        ids = [array("i", run) for run in runs]
        texts = self.model.decode([i.tolist() for i in ids]) if ids else []
        return [(" " + text if self.marked[i[0]] else text).encode() for i, text in zip(ids, texts, strict=True)]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """The texts whose ids are ``ids[first[i]:first[i + 1]]``."""
        begins = self.marked[ids]
        begins[1:] &= ~self.only_marks[ids[:-1]]
        held = np.diff(first) > 0
        begins[first[:-1][held]] = True
        run = np.cumsum(begins) - 1
        together = np.isin(run, run[self.special[ids]])
        at = np.flatnonzero(begins | ~together)
        order, whole, ends = ids[at].astype(np.int64), together[at], np.append(at[1:], len(ids))
        runs = [ids[a:b].astype("i4").tobytes() for a, b in zip(at[whole].tolist(), ends[whole].tolist(), strict=True)]
        known = self.texts.of(set(runs), self._decode_runs)
        order[whole] = len(self.pieces) + np.arange(len(runs))
        values = pa.concat_arrays([self.pieces, pa.array([known[r] for r in runs], pa.large_binary())])
        data, starts = joined(values, order)
        at = np.append(at, len(ids))
        cuts = starts[np.searchsorted(at, first)]
        lead = np.zeros(len(held), np.int64)
        lead[held] = self.marked[ids[first[:-1][held]]]
        return [str(data[a:b], "utf-8") for a, b in zip((cuts[:-1] + lead).tolist(), cuts[1:].tolist(), strict=True)]


@cache
def _words(path: str) -> MarkedWords:
    return MarkedWords(path)


def encode_texts(
    docs: DataFrame, model: str, decoded: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its whole text as the SentencePiece library encodes it.

    ``model`` is the model file's path, readable on every executor. No begin or end ids are added.
    ``decoded`` adds the column ``text``, what the library decodes the ids to. Null and empty texts have no
    ids and decode to an empty text. Repeated rows and null keys stay as they are, other columns are left out,
    and an empty table gives an empty result. A model whose pieces cross words raises an error.
    """
    kept = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])
    if decoded:
        kept = kept.append(pa.field("text", pa.string()))

    def encode(batches):
        for batch in batches:
            for names, texts in text_portions(batch.column(0).to_pylist(), batch.column(1).to_pylist(), TEXT_BYTES):
                coded = _words(model).encode([t or "" for t in texts])
                first = np.cumsum([0, *map(len, coded)]) // 4
                ids = np.frombuffer(b"".join(coded), np.int32)
                columns = [pa.array(names, pa.int64()), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))]
                if decoded:
                    columns.append(pa.array(_words(model).decode(ids, first), pa.string()))
                yield pa.record_batch(columns, schema=kept)

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(
        encode, "doc_id long, ids array<int>" + (", text string" if decoded else ""))


def decode_ids(tokens: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row of ``tokens``: what the library decodes its whole ``ids`` to.

    Meant for ids that ``encode_texts`` gives, without control ids. Null and empty ids give an empty text.
    """
    kept = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def decode(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            first = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
            texts = _words(model).decode(batch.column(1).flatten().to_numpy(), first)
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], schema=kept)

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")

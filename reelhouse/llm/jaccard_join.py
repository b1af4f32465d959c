"""Near-duplicate groups: documents whose five-word shingles overlap by a Jaccard of 0.8 or more.

Two documents that similar must share ``T`` shingles, a number that follows from their sizes. The
search for partners with T occurrences in a document's inverted lists follows DivideSkip: only the
shortest lists are merged to collect candidates, since a partner that reaches T cannot be missing
from all of them, and the long lists are never read but probed by binary search for the candidates
that came up.

1. Blocks of documents send their distinct shingles to buckets, which answer with each inverted
   list's length.
2. Each document then posts itself in its shortest lists only. A passage that many documents share
   has long lists and gathers no candidates.
3. In every list, the documents are first compared with its smallest one. What that leaves in
   different groups is then compared with each other, so that a large group of near copies costs
   one comparison per member and list, and still no link between groups is missed.
4. Candidates are compared by a bitmap of their shingles first, at most a quarter of a set's size. It proves
   most of those that share a passage or two too different, and only the others' sets are sent.

Documents with the same shingles are one node from the start, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelhouse.llm.blocks import BLOCK_BYTES, into_blocks, text_bytes
from reelhouse.llm.components import components
from reelhouse.llm.words import mix, split_words, window_hashes
from reelhouse.session import stage

SHINGLE = 5
_SALT = np.uint64(0x5851F42D4C957F2D)


def needed_overlap(a: int, b: int) -> int:
    """The shared shingles that sets of sizes ``a`` and ``b`` need: 100 * shared >= 80 * union."""
    return -(-4 * (a + b) // 9)


def shingle_sets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    all_windows = window_hashes(hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(all_windows[a:b - SHINGLE + 1]))
        elif b > a:  # a short text is one shingle
            sets.append(mix(window_hashes(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            sets.append(hashes[:0])
    first = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else hashes[:0], first


class ShingleBlock:
    """The shingle sets of a block's documents and the block's distinct shingles by bucket."""

    def __init__(self, table: pa.Table, buckets: int):
        self.ids = table.column("doc_id").to_numpy()
        self.shingles, self.first = shingle_sets(table.column("text").to_pylist())
        short = self.shingles % np.uint64(buckets) << np.uint64(32) | self.shingles >> np.uint64(32)
        self.keys, self.key_of, self.counts = np.unique(short, return_inverse=True, return_counts=True)

    def messages(self) -> list[dict]:
        bucket = (self.keys >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        low = self.keys.astype(np.uint32)
        out = []
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            gaps = np.diff(low[a:b], prepend=np.uint32(0))
            out.append({"bucket": int(bucket[a]), "n": int(b - a), "keys": pa.compress(gaps.tobytes(), "zstd", asbytes=True),
                        "counts": pa.compress(self.counts[a:b].astype(np.uint32).tobytes(), "zstd", asbytes=True)})
        return out

    def signatures(self, answers: pa.Table) -> list[dict]:
        """Per document: its set's size and digest, and the short lists it stands in with others."""
        bucket = (self.keys >> np.uint64(32)).astype(np.int64)
        level = np.ones(len(self.keys), np.uint8)
        for row in answers.to_pylist():
            a = int(np.searchsorted(bucket, row["bucket"]))
            level[a:a + row["n"]] = np.frombuffer(pa.decompress(row["levels"], row["n"], "zstd", asbytes=True), np.uint8)
        level, seen, out = level[self.key_of], set(), []
        mixed, salted = mix(self.shingles), mix(self.shingles ^ _SALT)
        for d, (a, b) in enumerate(zip(self.first[:-1], self.first[1:], strict=True)):
            n = int(b - a)
            row = {"doc_id": int(self.ids[d]), "n": n, "digest1": int(mixed[a:b].sum().astype(np.int64)),
                   "digest2": int(salted[a:b].sum().astype(np.int64)), "places": None, "lists": None, "shingles": None}
            out.append(row)
            same = (n, row["digest1"], row["digest2"])
            short = n - (4 * n + 4) // 5 + 1 if n else 0  # lists enough that a partner is in one of them
            if same in seen or np.count_nonzero(level[a:b] == 1) >= short:
                continue
            seen.add(same)
            order = np.lexsort((self.shingles[a:b], level[a:b]))[:short]
            shared = np.flatnonzero(level[a:b][order] > 1)
            row["places"] = shared.astype(np.int32)
            row["lists"] = self.shingles[a:b][order][shared].view(np.int64)
            row["shingles"] = self.shingles[a:b].tobytes()
        return out


def list_lengths(table: pa.Table) -> list[bytes]:
    """For each message in a bucket: the level of each key's list length, 1 for a length of 1."""
    rows = table.select(["n", "keys", "counts"]).to_pylist()
    read = lambda r, what: np.frombuffer(pa.decompress(r[what], 4 * r["n"], "zstd", asbytes=True), np.uint32)
    keys = np.concatenate([np.cumsum(read(r, "keys"), dtype=np.uint32) for r in rows])
    _, key_of = np.unique(keys, return_inverse=True)
    length = np.bincount(key_of, np.concatenate([read(r, "counts") for r in rows]))
    level = np.where(length < 16, length, 4 * np.log2(np.maximum(length, 1))).astype(np.uint8)[key_of]
    ends = np.cumsum([0, *(r["n"] for r in rows)])
    return [pa.compress(level[a:b].tobytes(), "zstd", asbytes=True) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _signatures(docs: DataFrame, key: str, text: str, block_bytes: int) -> DataFrame:
    blocks = max(1, -(-text_bytes(docs, text) // block_bytes))
    parts = into_blocks(docs.where(F.col(key).isNotNull()), blocks, key, text)
    sent = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("n", pa.int32()),
                      ("keys", pa.binary()), ("counts", pa.binary())])
    signed = pa.schema([
        ("doc_id", pa.int64()), ("n", pa.int64()), ("digest1", pa.int64()), ("digest2", pa.int64()),
        ("places", pa.list_(pa.int32())), ("lists", pa.list_(pa.int64())), ("shingles", pa.binary())])

    def send(table: pa.Table) -> pa.Table:
        number = table.column("block")[0].as_py()
        return pa.Table.from_pylist([m | {"block": number} for m in ShingleBlock(table, blocks).messages()], schema=sent)

    def answer(table: pa.Table) -> pa.Table:
        return table.select(["block", "bucket", "n"]).append_column("levels", pa.array(list_lengths(table), pa.binary()))

    def sign(table: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(ShingleBlock(table, blocks).signatures(answers), schema=signed)

    levels = (
        parts.groupBy("block").applyInArrow(send, "block int, bucket int, n int, keys binary, counts binary")
        .groupBy("bucket").applyInArrow(answer, "block int, bucket int, n int, levels binary"))
    return parts.groupBy("block").cogroup(levels.groupBy("block")).applyInArrow(
        sign, "doc_id long, n long, digest1 long, digest2 long, places array<int>, lists array<long>, shingles binary")


def share_enough(x: pa.Buffer, y: pa.Buffer) -> bool:
    """Whether two sorted shingle sets overlap enough, by binary search of the smaller one in the other."""
    a, b = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return np.count_nonzero(b[at] == a) >= needed_overlap(len(a), len(b))


def bitmap(shingles: pa.Buffer) -> bytes:
    """A set's size, then eight bits or more per shingle, of which each shingle sets one."""
    s = np.frombuffer(shingles, np.uint64)
    bits = np.zeros(64 << (len(s) // 8).bit_length(), bool)
    bits[s % np.uint64(len(bits))] = True
    return np.uint64(len(s)).tobytes() + np.packbits(bits, bitorder="little").tobytes()


def may_share_enough(x: pa.Buffer, y: pa.Buffer) -> bool:
    """False only if two sets can't overlap enough: a bit that one bitmap lacks is a shingle that its set lacks."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    words = min(len(a), len(b)) - 1
    bits_a, bits_b = (np.bitwise_or.reduce(v[1:].reshape(-1, words)) for v in (a, b))
    needed = needed_overlap(int(a[0]), int(b[0]))
    return (int(a[0]) - int(np.bitwise_count(bits_a & ~bits_b).sum()) >= needed
            and int(b[0]) - int(np.bitwise_count(bits_b & ~bits_a).sum()) >= needed)


@F.arrow_udf(BinaryType())
def _bitmaps(sets: pa.Array) -> pa.Array:
    return pa.array([bitmap(s.as_buffer()) for s in sets], pa.binary())


def _where(pairs: DataFrame, values: DataFrame, test: Callable[[pa.Buffer, pa.Buffer], bool]) -> DataFrame:
    """The pairs (a, b) whose documents' values (doc_id, value) pass a test."""

    def passed(batches):
        for batch in batches:
            both = zip(batch.column("value_a"), batch.column("value_b"), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([test(x.as_buffer(), y.as_buffer()) for x, y in both], pa.bool_()))

    named = lambda x: values.select(F.col("doc_id").alias(x), F.col("value").alias(f"value_{x}"))
    return pairs.join(named("a"), "a").join(named("b"), "b").select("a", "b", "value_a", "value_b").mapInArrow(
        passed, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    likely = _where(pairs, sets.select("doc_id", _bitmaps("shingles").alias("value")), may_share_enough)
    return _where(likely, sets.select("doc_id", F.col("shingles").alias("value")), share_enough)


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id reachable over links, the document's own if it has none.
    Letters A-Z count as lower case. A text of one to four words is one shingle; a null or blank
    one has none and links with nothing. ``key`` holds whole numbers; rows where it is null are
    left out, and repeated rows give repeated results.
    """
    signed = stage(_signatures(docs, key, text, block_bytes), "shingle-signatures")
    same = ["n", "digest1", "digest2"]
    first = signed.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", *same).join(first, same, "left").select(
        "doc_id", "n", F.coalesce("first", "doc_id").alias("first"))
    # One set for each class of copies: every block kept one, under its own document's id.
    sets = signed.where("shingles is not null").select("doc_id", *same, "places", "lists", "shingles").join(
        first, same).groupBy("first").agg(F.max_by(F.struct("n", "places", "lists", "shingles"), "doc_id").alias("s")).select(
        F.col("first").alias("doc_id"), "s.*")
    sets = stage(sets, "shingle-sets")
    posted = stage(
        sets.select("doc_id", "n", F.explode(F.arrays_zip("lists", "places")).alias("p")).select(
            F.col("p.lists").alias("list"), "doc_id", (F.col("n") - F.col("p.places")).alias("left"), "n"),
        "shingle-postings")

    # What the two sets hold from their first shared shingle on must suffice for the overlap.
    enough = lambda a, b: 9 * F.least(a["left"], b["left"]) >= 4 * (a["n"] + b["n"])
    entry = F.struct("doc_id", "n", "left")
    heads = posted.groupBy("list").agg(F.min(entry).alias("head"), F.max("doc_id").alias("last")).where(
        F.col("head.doc_id") < F.col("last")).select("list", "head")
    stars = posted.join(heads, "list").where(F.col("doc_id") > F.col("head.doc_id")).where(
        enough({"left": F.col("left"), "n": F.col("n")}, F.col("head"))).select(
        F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).distinct()
    links = stage(_verified(stars, sets), "near-links")
    group = components(links)

    grouped = stage(
        posted.join(group, F.col("doc_id") == F.col("node"), "left").select(
            "list", "doc_id", "n", "left", F.coalesce("root", "doc_id").alias("root")), "grouped-postings")
    main = grouped.groupBy("list", "root").agg(F.count(F.lit(1)).alias("size")).groupBy("list").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    a = grouped.join(main, "list").where("root != main").select("list", F.struct("doc_id", "n", "left", "root", "main").alias("a"))
    b = grouped.select("list", F.struct("doc_id", "n", "left", "root").alias("b"))
    crossing = a.join(b, "list").where(
        (F.col("a.root") != F.col("b.root"))
        & ((F.col("b.root") == F.col("a.main")) | (F.col("a.doc_id") < F.col("b.doc_id")))
        & enough(F.col("a"), F.col("b"))
    ).select(F.greatest("a.doc_id", "b.doc_id").alias("a"), F.least("a.doc_id", "b.doc_id").alias("b")).distinct()
    more = stage(_verified(crossing.join(stars, ["a", "b"], "left_anti"), sets), "near-links")
    if more.take(1):
        group = components(group.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    return copies.join(group, F.col("first") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, the smallest id, of every near-duplicate group.

    Documents without words and rows with a null id stay.
    """
    others = near_duplicate_groups(docs, key, text).where("component_id < doc_id").select(
        F.col("doc_id").alias("__copy"))
    return docs.join(others, F.col(key) == F.col("__copy"), "left_anti")

"""Packing must be gapless and lose no token; shards must be even and follow the curve."""

import os
import random
from collections import defaultdict

import numpy as np
from corpus import documents, frame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.packing import OpenSequences, pack_pieces, token_pieces
from reelhouse.llm.sharding import grid_cuts, hilbert_index, hilbert_shards, write_shards

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sequences_give_back_every_documents_ids(spark):
    pieces = pack_pieces(token_pieces(frame(spark), TOKENIZER, length=64), length=64).collect()
    room, held = defaultdict(list), defaultdict(list)
    for p in pieces:
        room[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id].append((p.piece, p.start, list(np.frombuffer(p.ids, "<u4"))))
    for placed in room.values():
        assert [o for o, _ in sorted(placed)] == list(np.cumsum([0] + [n for _, n in sorted(placed)][:-1]))
        assert sum(n for _, n in placed) <= 64
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc, text, *_ in documents()[:-2]:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        got = sorted(set((piece, start, tuple(ids)) for piece, start, ids in held[doc]))
        assert [i for _, _, ids in got for i in ids] == want
        assert [start for _, start, _ in got] == list(range(0, len(want), 64))


def test_open_sequences_stay_bounded_and_the_fullest_closes():
    packed = OpenSequences(10, most=2)
    assert [packed.place(n) for n in (7, 5, 6)] == [(0, 0), (1, 0), (2, 0)]  # the third closes the first
    assert packed.place(3) == (2, 6)
    assert packed.place(5) == (1, 5)
    assert packed.open == 1


def test_the_curve_visits_neighbouring_cells(spark):
    cells = spark.range(4**3).select(*[((F.col("id") / 4**k).cast("long") % 4).alias(f"c{k}") for k in range(3)])
    path = cells.withColumn("at", hilbert_index([F.col(f"c{k}") for k in range(3)], bits=2)).orderBy("at").collect()
    assert [r["at"] for r in path] == list(range(64))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(path, path[1:], strict=False))


def test_shards_are_even_gapless_and_written_apart(spark, tmp_path):
    docs = frame(spark)
    sharded = hilbert_shards(docs, "doc_id", ["lang", "source", "n_chars"], shards=4)
    slots = defaultdict(list)
    for r in sharded.collect():
        slots[r.shard].append(r.slot)
    sizes = [len(v) for v in slots.values()]
    assert sum(sizes) == len(documents()) and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    write_shards(sharded, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(documents())


def test_cuts_equal_the_quantiles_of_the_sorted_values(spark):
    pick = random.Random(5)
    numbers = [int(pick.expovariate(0.01)) for _ in range(3000)] + [50] * 1500
    names = [f"common_crawl_{2000 + n}" for n in numbers]  # equal in their first 13 letters
    df = spark.createDataFrame([*zip(numbers, names, strict=True), (None, None)], "n long, name string").repartition(5)
    for column, values in (("n", sorted(numbers)), ("name", sorted(names))):
        want = sorted({values[-(-i * len(values) // 16) - 1] for i in range(1, 16)})
        assert grid_cuts(df, column, 4) == grid_cuts(df.repartition(2), column, 4) == want


def test_sources_with_a_common_prefix_get_cells_of_their_own(spark):
    rows = [(i, f"common_crawl_{2015 + i % 9}" if i % 10 else None) for i in range(500)]
    sharded = hilbert_shards(spark.createDataFrame(rows, "doc_id long, source string"), "doc_id", ["source"], shards=5)
    cells = defaultdict(set)
    for r in sharded.collect():
        cells[r.source].add(r.curve)
    assert all(len(c) == 1 for c in cells.values()) and len({min(c) for c in cells.values()}) == len(cells) == 10


def test_a_shard_covers_a_small_box_of_every_dimension(spark):
    rows = [(i, i * 7919 % 256, f"source {i * 104729 % 251:03}") for i in range(4096)]
    sharded = hilbert_shards(spark.createDataFrame(rows, "doc_id long, n long, source string"), "doc_id", ["n", "source"], shards=16)
    boxes = sharded.groupBy("shard").agg(F.max("n") - F.min("n"), F.countDistinct("source")).collect()
    assert len(boxes) == 16 and all(n < 140 and sources < 140 for _, n, sources in boxes)


def test_empty_tables(spark):
    assert pack_pieces(token_pieces(frame(spark, []), TOKENIZER)).collect() == []
    assert hilbert_shards(frame(spark, []), "doc_id", ["lang", "n_chars"]).collect() == []

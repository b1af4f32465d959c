"""Repeated passages, repeated lines and near duplicates against brute-force versions."""

from collections import Counter, defaultdict

import pyarrow as pa
from corpus import documents, frame, sentence, words

from reelhouse.llm.components import components
from reelhouse.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from reelhouse.llm.line_dedup import drop_repeated_lines
from reelhouse.llm.substring_dedup import STRING_BYTES, Block, crowded_cells, drop_repeated_passages, frequent_cells


def test_words_of_an_earlier_documents_windows_go(spark):
    got = sorted((r.doc_id or 10**9, r.text, r.n_words, r.n_removed)
                 for r in drop_repeated_passages(frame(spark), block_bytes=3000).collect())
    first: dict = {}
    rows = sorted((r[0] or 10**9, r[1]) for r in documents() if r[1]) + [(r[0], r[1]) for r in documents() if not r[1]]
    for doc, text in rows:
        w = words(text)
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(doc, first.get(tuple(w[i:i + 13]), doc))
    want = []
    for doc, text in rows:
        w = words(text)
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < doc for j in range(i, i + 13)}
        want.append((doc, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    assert got == sorted(want)
    assert any(w[3] for w in want)


def test_a_passage_in_every_document_fills_no_bucket(spark):
    passage, block_bytes, largest = sentence(1, 40), 20_000, []
    for n in (300, 1200):
        texts = [f"{sentence(10 + i, 30)} a{i} {passage} b{i} {sentence(9000 + i, 30)}" for i in range(n)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        blocks = sum(map(len, texts)) // block_bytes
        crowded = crowded_cells(docs, "text", blocks, block_bytes // STRING_BYTES)
        load = Counter()
        for b in range(blocks):
            own = pa.table({"doc_id": range(b, n, blocks), "text": [t.encode() for t in texts[b::blocks]]})
            for bucket, start, end in Block(own, blocks, crowded).buckets():
                load[bucket] += end - start
        largest.append(max(load.values()))
        got = {r.doc_id: r.n_removed for r in drop_repeated_passages(docs, block_bytes=block_bytes).collect()}
        assert got == {i: 40 if i else 0 for i in range(n)}
    assert len(crowded) and largest[1] < 1.5 * largest[0], largest


def test_only_frequent_minimisers_are_reported(spark):
    passage, block_bytes = sentence(1, 40), 20_000
    for shared, most_rows in (("", 0), (passage, 60)):
        texts = [f"{sentence(10 + i, 60)} a{i} {shared} b{i}" for i in range(1500)]
        docs, size = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4), sum(map(len, texts))
        found = frequent_cells(docs, "text", size // block_bytes, block_bytes // STRING_BYTES, size).count()
        assert bool(shared) <= found <= most_rows  # of over 300 classes in each of four tasks


def test_groups_equal_all_pairs_compared(spark):
    sets = {}
    for doc, text, *_ in documents():
        if doc is not None:
            w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
            sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicate_groups(frame(spark), block_bytes=3000).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(d, len(s), root[d]) for d, s in sets.items()}
    assert len(got) == len(documents()) - 1  # the row without an id is left out, the repeated one is not
    kept = drop_near_duplicates(frame(spark)).collect()
    assert {r.doc_id for r in kept} == {None} | {d for d in sets if root[d] == d}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(20)] + [(31, 30), (30, 30), (None, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_repeated_lines_go_where_three_in_a_row_stand_earlier(spark):
    rows = documents()
    got = defaultdict(list)
    result = drop_repeated_lines(frame(spark))
    assert result.columns == frame(spark).columns
    for r in result.collect():
        got[r.doc_id].append(r.text)
    last = max(r[0] for r in rows if r[0])
    assert got[last][0].split("\n")[1:] == ["", "", "last"]
    changed = {r[0] for r in rows if r[0] and got[r[0]][0] != r[1]}
    assert changed == {last}


def test_overlapping_windows_merge_and_emptied_texts_can_go(spark):
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ne\ny"), (3, "b\nc\nd"), (4, "a\nb"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: "a\nb\nc\nd\ne", 2: "x\ny", 3: "", 4: "a\nb", 5: None, 6: ""}
    assert {r.doc_id for r in drop_repeated_lines(docs, keep_emptied=False).collect()} == {1, 2, 4, 5, 6}


def test_empty_tables(spark):
    for operator in (drop_repeated_passages, drop_repeated_lines, near_duplicate_groups, drop_near_duplicates):
        assert operator(frame(spark, [])).collect() == []

"""Removal of repeated lines against a plain walk over all documents."""

import random

from corpus import words

from reelhouse.llm.line_dedup import drop_repeated_lines


def without_repeats(texts: dict[int, str | None]) -> dict[int, str | None]:
    seen, kept = set(), {}
    for doc in sorted(texts):
        lines = (texts[doc] or "").split("\n")
        full = [i for i, line in enumerate(lines) if words(line)]
        gone = set()
        for at in zip(full, full[1:], full[2:], strict=False):
            window = tuple(lines[i] for i in at)
            gone |= set(at) if window in seen else set()
            seen.add(window)
        kept[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else texts[doc]
    return kept


def test_lines_equal_a_plain_walk(spark):
    pick = random.Random(8)
    line = lambda: pick.choice(["", " ", "a", "b", "c c", "d", "é", "f", "g"])
    texts = {i: "\n".join(line() for _ in range(pick.randint(0, 14))) for i in range(150)}
    texts |= {200: None, 201: "", 202: "\n" * 5, 203: "\n".join(f"row {i}" for i in range(30_000)), 204: "new\nrow 7\nrow 8\nrow 9\nend"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    want = without_repeats(texts)
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == want
    assert want[204] == "new\nend" and sum(want[i] != texts[i] for i in texts) > 50

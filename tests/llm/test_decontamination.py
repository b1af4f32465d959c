"""Benchmark leaks against an exhaustive search, at several index sizes and beside unrelated items."""

import math
import random
import re
from collections import Counter

from corpus import frame, sentence

from reelhouse.llm.decontamination import find_leaks, question_and_answer


def plain(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def exhaustive_leaks(texts: dict[int, str], items: dict[int, str]) -> dict[tuple[int, int], tuple]:
    """Every passage scored against every item, then every stretch of it compared with the item."""
    shingles = lambda w, n: {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
    worded = {i: plain(t) for i, t in items.items()}
    mean = sum(map(len, worded.values())) / len(worded)
    held_by = Counter(w for words in worded.values() for w in set(words))
    found = {}
    for item, words in worded.items():
        impact = {w: math.log(1 + (len(items) - held_by[w] + 0.5) / (held_by[w] + 0.5)) * n * 2.2
                  / (n + 1.2 * (0.25 + 0.75 * len(words) / mean)) for w, n in Counter(words).items()}
        parts = []
        for part, size in zip(map(plain, question_and_answer(items[item])), (5, 1), strict=True):
            size = size if len(part) >= size else 1
            parts.append((size, shingles(part, size)))
        stretch = 32
        while stretch < len(words):
            stretch *= 2
        for doc, text in texts.items():
            w = plain(text)
            for start in range(0, len(w), stretch):
                passage = w[start:start + 2 * stretch]
                score = sum(impact.get(word, 0) for word in set(passage)) / sum(impact.values())
                if score < 0.5 - 1e-9 or any(2 * len(part & shingles(passage, size)) < len(part) for size, part in parts):
                    continue
                for i in range(max(1, len(passage) - stretch + 1)):
                    near = passage[i:i + stretch]
                    shares = [len(part & shingles(near, size)) / len(part) for size, part in parts]
                    if min(shares) >= 0.5:
                        found[doc, item] = max(found.get((doc, item), 0), round(score, 6))
    return found


def leaks(spark, texts, items, **options):
    docs = frame(spark, [(i, t, None, None, None, None, None, None) for i, t in texts.items()])
    rows = find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"), **options).collect()
    assert len({(r.doc_id, r.item_id) for r in rows}) == len(rows)
    return {(r.doc_id, r.item_id): r.score for r in rows}


def test_pivots_miss_nothing_that_an_exhaustive_search_finds(spark):
    pick = random.Random(5)
    vocabulary = sentence(1, 400).split()  # few words, so that passages share many with every item
    text = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    items = {i: f"{text(pick.choice((6, 20, 45, 90)))}. {text(pick.choice((1, 4, 12)))}." for i in range(60)}

    def worn(item: str) -> str:
        """The item with some of its words exchanged."""
        wear = pick.choice((0, 0.05, 0.1, 0.2))
        return " ".join(pick.choice(vocabulary) if pick.random() < wear else w for w in item.split())

    texts = {i: f"{text(pick.randint(0, 200))} {worn(items[i % 60])} {text(pick.randint(0, 200))}" for i in range(150)}
    wanted = exhaustive_leaks(texts, items)
    assert 60 < len(wanted) < 150
    for size in (1 << 20, 9000, 4000):
        got = leaks(spark, texts, items, index_bytes=size)
        assert got.keys() == wanted.keys()
        assert all(abs(got[pair] - wanted[pair]) < 1e-5 for pair in wanted)


def test_a_long_item_does_not_change_what_is_found_of_others(spark):
    question, answer = sentence(20, 30), sentence(21, 12)
    scattered = " ".join(f"{word} {sentence(30 + i, 60)}" for i, word in enumerate(answer.split()))
    texts = {1: f"{question}. {scattered}", 2: f"{sentence(22, 500)} {question}. {answer}."}
    items = {7: f"{question}. {answer}."} | {i: sentence(100 + i, 40) for i in range(10, 30)}
    long_item = sentence(99, 3000)
    assert leaks(spark, texts, items).keys() == {(2, 7)}
    assert leaks(spark, texts | {3: long_item}, items | {8: long_item}).keys() == {(2, 7), (3, 8)}

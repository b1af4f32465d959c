"""Phrase counts and scores must equal a plain count over the whole texts."""

import random
import re
from collections import Counter, defaultdict

import pytest
from corpus import frame
from pyspark.sql import functions as F

from reelhouse.llm import collocations as c

ROWS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least: int, most: int) -> list[tuple]:
    """The same result with dictionaries in memory."""
    counts: dict = defaultdict(Counter)
    total: Counter = Counter()
    for text, lang in rows:
        lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for phrase, n in f.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], n)
        found = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and not (longest[phrase] and 100 * longest[phrase] >= 50 * a):
                score, _, left, right = min(
                    (10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:most])]
    return sorted(out)


def rows(df) -> list[tuple]:
    return sorted(tuple(r[name] for name in ROWS) for r in df.collect())


def texts() -> list[tuple]:
    pick = random.Random(5)
    vocabulary = ["the", "of", "The", "New", "york", "city", "ü", "語", "a\xa0b", "x" * 3000, "end"]

    def some():
        breaks = [" ", " ", " ", "  ", "\t", ". ", "\n", "\r\n", ","]
        return "".join(pick.choice(vocabulary[:pick.choice([3, 11])]) + pick.choice(breaks) for _ in range(pick.randint(1, 120)))

    return [(some(), pick.choice(["en", "en", "de", None])) for _ in range(150)] + [
        (None, "en"), ("", None), (" \t\n.,", "fr"), ("in spite of " * 3000, "en"), ("one", "it")]


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_a_plain_count(spark, monkeypatch, small):
    if small:  # many portions, seams inside pieces, several buckets
        for name, size in {"PORTION_BYTES": 40, "WORDS_AT_ONCE": 50, "BUCKET_BYTES": 30_000}.items():
            monkeypatch.setattr(c, name, size)
    data = texts()
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in data], "text string, lang string, count int, word string")
    for most in (2000, 7):
        assert rows(c.collocations(docs.repartition(3), least=4, most=most)) == plain(data, 4, most)


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012, 987_654_321_013, 999_999_999_989
    got = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(F.expr(c._score("a", "l", "r"))).first()[0]
    assert got == 10**6 * a * a // (left * right)


def test_an_empty_table_has_no_phrases(spark):
    assert c.collocations(frame(spark, [])).collect() == []

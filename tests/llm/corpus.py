"""Made-up documents for the tests: random words, copies, odd rows and clashing columns."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, curve string, bucket int"


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 6))) for _ in range(words))


def documents() -> list[tuple]:
    passage = sentence(1, 40)
    near = sentence(2, 120).split()
    texts = [
        sentence(3, 60) + " " + passage,
        passage + "\n" + sentence(4, 30),
        sentence(5, 200),
        sentence(5, 200),
        sentence(5, 200),
        " ".join(near),
        " ".join(["changed", *near[1:]]),
        " ".join([*near[:60], "other", *near[61:]]).upper(),
        "the " * 50,
        None, "", " \t\n ", "word", "word", "two words", "ünï cödé ß 語 " * 9,
        sentence(6, 5000) + " " + passage,
        "line one here\nline two here\nline three here\nline four\n" + sentence(7, 20),
        sentence(8, 12) + "\n\nline one here\nline two here\n\nline three here\nlast",
    ]
    rows = [(i * 3 + 1, t, "en" if i % 2 else None, "hot" if i % 3 else None, len(t or ""), 7, "x", 1)
            for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, texts[2], None, None, None, None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]

"""Sizes from posting lists must equal applying the filters one after the other."""

import random
from itertools import permutations

from corpus import documents, frame
from pyspark.sql import functions as F

from reelhouse.llm.filter_audit import audit_filters, audit_fixed_filters, difference, gallop, union
from reelhouse.llm.words import split_words

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def one_by_one(rows: list[tuple[str, set, set]], names: str) -> dict:
    """(part, order, step) -> counts, from rows of (part, filters failed, labels)."""
    out: dict = {}
    for part in {p for p, _, _ in rows}:
        here = [(f, marks) for p, f, marks in rows if p == part]
        shapley = dict.fromkeys(names, 0)
        for order in permutations(names):
            left = here
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in here) - len(gone), sum(f == {name} for f, _ in here),
                    sum("good" in m for _, m in gone), sum("toxic" in m for _, m in gone)]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return out


def result(df) -> dict:
    return {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in df.collect()}


def test_merges_of_sorted_lists():
    pick = random.Random(3)
    for _ in range(2000):
        lists = [sorted(pick.sample(range(50), pick.randint(0, pick.choice([2, 40])))) for _ in range(pick.randint(1, 5))]
        assert union(lists) == sorted(set().union(*lists))
        assert difference(lists[0], lists[-1]) == sorted(set(lists[0]) - set(lists[-1]))
        assert gallop(lists[0], 0, 25) == sum(i < 25 for i in lists[0])


def test_every_order_equals_filtering_one_by_one(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # several ranges per part
    pick = random.Random(4)
    rows = [(pick.choice(["en", "en", "de", None, "it"]), [pick.random() < p for p in (0.3, 0.1, 0.5, 0.02, 0.2)]) for _ in range(900)]
    data = [(i // 2 if i % 50 else None, part, *flags[:3], flags[3] or None, flags[4]) for i, (part, flags) in enumerate(rows)]
    df = spark.createDataFrame(data, "doc_id long, part string, a boolean, b boolean, c boolean, good boolean, toxic boolean")
    got = audit_filters(df, {"X": "a", "Y": "b", "Z": "c"}, {"good_lost": "good", "toxic_lost": "toxic"})
    want = one_by_one([
        (part or "", {n for n, f in zip("XYZ", flags, strict=False) if f}, {n for n, f in zip(["good", "toxic"], flags[3:], strict=True) if f})
        for part, flags in rows], "XYZ")
    assert result(got) == want
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fixed_filters_on_odd_texts(spark):
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 1), (7, 1, None), (10, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    rows, first = [], {}
    for doc, text, *_ in documents():
        first[text or ""] = min(doc or 10**9, first.get(text or "", 10**9))
    for doc, text, lang, *_ in documents():
        text = text or ""
        words = split_words([text.encode()])
        found = [bytes(words.data[a:b - 1]) for a, b in zip(words.at, words.at[1:], strict=False)]
        failed = {name for name, fails in {
            "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found),
            "C": 100 * sum("A" <= ch <= "Z" for ch in text) > 10 * len(text), "D": any(ch in "#$%&*|" for ch in text),
            "E": doc is not None and first[text] < doc}.items() if fails}
        rows.append((lang or "", failed, {1: {"good"}, 7: {"good", "toxic"}}.get(doc, set())))
    assert result(audit_fixed_filters(frame(spark), labels)) == one_by_one(rows, "ABCDE")
    assert audit_fixed_filters(frame(spark, []), labels).where(F.lit(True)).collect() == []

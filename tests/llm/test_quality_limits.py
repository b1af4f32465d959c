"""Limits and verdicts of the quality rules against plain quartiles."""

import random

from corpus import frame, sentence

from reelhouse.llm.quality_rules import FENCE, SHARES, judge_documents


def measured_documents(n: int) -> list[tuple]:
    pick = random.Random(3)

    def text(i: int) -> str:
        words = sentence(i, pick.randint(15, 60)).split()
        marked = pick.choice((0, 0, 0, 0.1, 0.2, 0.9))
        return " ".join(f"{w}#" if pick.random() < marked else w for w in words)

    return [(i, text(i), pick.choice(("en", "de", None)), pick.choice("ab"), 0, 0, "", 0) for i in range(n)]


def test_verdicts_equal_plain_quartiles_however_the_rows_are_dealt(spark):
    rows = measured_documents(900)
    docs = frame(spark, rows)
    runs = [{r.doc_id: r for r in judge_documents(docs.repartition(n)).collect()} for n in (1, 7)]
    assert runs[0] == runs[1] and len(runs[0]) == 900
    group = {r[0]: (r[2], r[3]) for r in rows}
    judged = {i: r for i, r in runs[0].items() if not r.base_failed}
    kept, near = set(judged), set()
    for g in set(group.values()):
        members = [i for i in judged if group[i] == g]
        for share, least in SHARES.items():
            values = sorted(judged[i][share] for i in members)
            low, high = (values[-(-len(values) * q // 4) - 1] for q in (1, 3))
            limit = high + max(FENCE * (high - low), least)
            assert abs(judged[members[0]][f"{share}_limit"] - limit) <= 0.01 * (high + FENCE * (high + low)) + 1e-5
            kept -= {i for i in members if judged[i][share] > limit}
            near |= {i for i in members if abs(judged[i][share] - limit) < 0.05 * limit}
    assert len(near) < 30 < len(judged) - len(kept)
    assert {i for i in judged if judged[i].kept} - near == kept - near
    assert not any(r.kept for r in runs[0].values() if r.base_failed)

"""Near duplicates among texts that are all built from the same few passages."""

import random
from itertools import combinations

from corpus import sentence

from reelhouse.llm.jaccard_join import bitmap, may_share_enough, near_duplicate_groups, share_enough, shingle_sets


def mixed_texts(n: int) -> list[str]:
    passages, pick = [sentence(i, 50) for i in range(12)], random.Random(4)
    return [" ".join(passages[k] for k in sorted(pick.sample(range(12), 6))) + f" end{i}" for i in range(n)]


def sets_of(texts: list[str]) -> list[bytes]:
    shingles, first = shingle_sets([t.encode() for t in texts])
    return [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]


def test_bitmaps_rule_out_most_pairs_and_no_link():
    sets = sets_of(mixed_texts(200))
    bits = [bitmap(s) for s in sets]
    linked = {p for p in combinations(range(200), 2) if share_enough(sets[p[0]], sets[p[1]])}
    likely = {p for p in combinations(range(200), 2) if may_share_enough(bits[p[0]], bits[p[1]])}
    assert linked and linked <= likely and len(likely) < 0.03 * 200 * 199 / 2


def test_bitmaps_of_different_sizes_keep_every_link():
    pick = random.Random(6)
    for n in [*range(1, 40), 63, 64, 65, 127, 128, 500]:
        words = sentence(n, n + 4).split()
        longer = " ".join([*words, *sentence(n + 1, pick.randint(0, n // 3 + 1)).split()])
        a, b = sets_of([" ".join(words), longer])
        assert may_share_enough(bitmap(a), bitmap(b)) or not share_enough(a, b)


def test_groups_of_mixed_texts_equal_all_pairs_compared(spark):
    texts = mixed_texts(120)
    sets, root = sets_of(texts), list(range(120))
    for a, b in combinations(range(120), 2):
        if share_enough(sets[a], sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), block_bytes=20_000)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))
    assert len(set(root)) < 120

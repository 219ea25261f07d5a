import random

import numpy as np

from fleetpulse.llm.contamination import leaks, tiles


def plain_tiles(a, b, least):
    """Greedy string tiling by comparing all pairs of positions."""
    used_a, used_b, total = set(), set(), []
    while True:
        best = least - 1
        matches = []
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while (i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]
                       and i + n not in used_a and j + n not in used_b):
                    n += 1
                if n > best:
                    best, matches = n, [(i, j)]
                elif n == best and n >= least:
                    matches.append((i, j))
        if best < least:
            return sorted(total)
        for i, j in matches:
            if used_a.isdisjoint(range(i, i + best)) and used_b.isdisjoint(range(j, j + best)):
                used_a |= set(range(i, i + best))
                used_b |= set(range(j, j + best))
                total.append(best)


def test_tiles_match_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        a = [rng.randrange(40) for _ in range(60)]
        b = a[30:50] + a[5:20] + [rng.randrange(40) for _ in range(10)]
        got = tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)
        assert sorted(n for _, _, n in got) == plain_tiles(a, b, 3)
        assert all(a[i : i + n] == b[j : j + n] for i, j, n in got)


def test_whole_reordered_and_clean_documents(spark):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [prose(40) for _ in range(6)]
    docs = {
        1: prose(300) + items[0] + prose(50),
        2: prose(20) + items[1][20:] + prose(30) + items[1][:20],
        3: prose(400),
        4: items[2][:15] + prose(100),
        5: items[3] + items[4],
        6: [],
    }
    rows = [(i, " ".join(t), "x") for i, t in docs.items()] + [(7, None, "x"), (1, " ".join(docs[1]), "x")]
    bench = [(i, " ".join(t).upper()) for i, t in enumerate(items)] + [(8, None), (9, ""), (10, "w1 w2")]
    a = spark.createDataFrame(rows, "doc_id long, text string, item string")
    b = spark.createDataFrame(bench, "item_id long, text string")
    want = [(1, 0), (1, 0), (2, 1), (5, 3), (5, 4)]
    for chars in (10**6, 300):
        assert sorted((r.doc_id, r.item_id) for r in leaks(a, b, slice_chars=chars).collect()) == want
    assert leaks(a, b.where("item_id < 0")).count() == 0
    assert leaks(a.where("doc_id < 0"), b).count() == 0

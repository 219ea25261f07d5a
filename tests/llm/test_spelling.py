import random
import re
from collections import Counter

import numpy as np

from fleetpulse.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return out


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(60)]
    texts = [None, "", "12 ..", "Zürich ZÜRICH zürich zürich Zürich zürich Zurich"]
    for word in words:
        for other in {word, word[1:], word[:3] + "x" + word[3:], word[:-1] + "ÿ"}:
            texts.append(f"{other}, " * rng.choice([1, 4, 5, 6, 25, 130, 700]))
    texts += ["a" * 3000 + " "] * 2 + [("a" * 3000 + " ") * 5, ("a" * 1500 + "b" + "a" * 1499 + " ") * 5]
    # Columns that clash with internal names must not disturb the result.
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, id int, word string")
    got = [tuple(r) for r in spelling.variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts)


def test_chains_of_forms_lead_to_one_root(spark):
    texts = [f"{w} " * n for w, n in [("abcdef", 5), ("abcdefg", 25), ("abcdefgh", 125), ("abcdefghi", 625), ("abcdefghij", 3125)]]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.root for r in spelling.variants(docs).collect()} == {"abcdefghij"}


def test_neighbour_keys_hold_every_edit(monkeypatch):
    symbols = np.array([[1, 2, 2, 4], [3, 3, 3, 3]], np.uint64)
    key = lambda row: spelling.reduced_keys(np.array([row], np.uint64))[0]
    for at_once in (2_000_000, 1):
        monkeypatch.setattr(spelling, "NEIGHBOURS_AT_ONCE", at_once)
        made = np.concatenate(list(spelling.neighbour_keys(symbols)), axis=1)
        for row, keys in zip(symbols.tolist(), made):
            edits = {tuple(row)}
            for i in range(5):
                edits |= {(*row[:i], c, *row[i:]) for c in range(1, spelling.SYMBOLS + 1)}
                edits |= {(*row[:i], *row[i + 1 :])} | {(*row[:i], c, *row[i + 1 :]) for c in range(1, spelling.SYMBOLS + 1)} if i < 4 else set()
            assert {key(e) for e in edits} == set(keys)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.variants(spark.createDataFrame([(None,), ("short words",)], "text string")).count() == 0

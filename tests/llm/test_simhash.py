import random

import xxhash

from fleetpulse.llm.simhash import block_masks, fingerprint, near_duplicates


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
              for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    ids = sorted(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_definition():
    for text in [None, "", " \n", "One", "a b c", "a b c d", "É É x y A\x0bB c d e f g", "w " * 9000]:
        assert fingerprint(text, 4) == plain_fingerprint(text)


def test_a_mask_covers_equal_bits_of_every_close_pair():
    rng = random.Random(1)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(difference & m == 0 for m in block_masks(4))


def test_groups_match_brute_force(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "   ", "short text", "short text"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=150)
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    # Columns that clash with internal names must not disturb the result.
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, first int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    groups = plain_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_split_buckets_keep_every_link(spark):
    from pyspark.sql import functions as F

    from fleetpulse.llm.simhash import close_links
    from fleetpulse.operators.graph import connected_components

    prints = spark.createDataFrame([(1 << i | 1 << j, 100 * i + j) for i in range(9) for j in range(i)],
                                   "print long, first long")
    links = close_links(prints, 4, part_rows=5)
    assert links.count() < 36 * 35 * 10
    groups = connected_components(links, "left", "right")
    assert groups.select("node").distinct().count() == 36
    assert groups.agg(F.countDistinct("component")).first()[0] == 1


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_table_of_the_corpus_is_broadcast(spark, monkeypatch):
    from fleetpulse.llm import simhash

    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    store = simhash.stored
    monkeypatch.setattr(simhash, "stored", stored)
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)], "doc_id long, text string")
    plans.append(near_duplicates(docs)._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)

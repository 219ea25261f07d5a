import hashlib
import random

import pytest

from fleetpulse.llm.repeats import add_runs, find_runs, lyndon_lengths, run_digests


def plain_lyndon(x):
    smallest = lambda w: all(w < w[k:] for k in range(1, len(w)))
    return [max(e - i for e in range(i + 1, len(x) + 1) if smallest(x[i:e])) for i in range(len(x))]


def plain_runs(x, least=12):
    found = []
    for period in range(1, len(x) // 2 + 1):
        start = 0
        while start + period < len(x):
            end = start
            while end + period < len(x) and x[end] == x[end + period]:
                end += 1
            stretch = x[start : end + period]
            shorter = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if end > start and len(stretch) >= max(least, 2 * period) and not shorter:
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_match_brute_force():
    rng = random.Random(1)
    assert lyndon_lengths([]) == []
    for _ in range(400):
        x = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 14))
        x = [sorted(set(x)).index(v) for v in x]
        assert lyndon_lengths(x) == plain_lyndon(x)


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_match_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(300):
        x = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(0, 60))]
        x = x[: rng.randint(0, 60)] + x[: rng.randint(1, 12)] * rng.randint(0, 5)
        assert find_runs(x) == plain_runs(x)


def test_self_similar_texts():
    thue_morse = [b"%d" % (i.bit_count() % 2) for i in range(600)]
    fibonacci = [b"a"]
    other = [b"b"]
    while len(fibonacci) < 500:
        fibonacci, other = fibonacci + other, fibonacci
    for x in (thue_morse, fibonacci):
        assert find_runs(x) == plain_runs(x)


def test_columns(spark):
    line = "  one TWO one\x0btwo "
    texts = {1: None, 2: "", 3: " \n", 4: "a " * 12, 5: "x " + "a b c " * 5 + "y " + "é " * 15, 6: line * 9, 7: "a b " * 30_000, 8: "no repeats"}
    # Columns that clash with internal names must not disturb the result.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*texts.items(), (4, texts[4])]], "doc_id long, text string, runs string, starts int")
    got = {r.doc_id: r for r in add_runs(docs).collect()}
    assert add_runs(docs).columns == ["doc_id", "text", "runs", "starts", "collapsed"]
    assert [r.asDict() for r in got[5].runs] == [{"start": 1, "length": 15, "period": 3}, {"start": 17, "length": 15, "period": 1}]
    assert got[5].collapsed == "x a b c y é" and got[7].collapsed == "a b" and got[8].collapsed == "no repeats"
    assert all(got[i].runs == [] and got[i].collapsed == "" for i in (1, 2, 3))

    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert run_digests(docs).count() == 9 and run_digests(docs.limit(0)).count() == 0
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(digests[5])[1:] == (2, 1, 15, 3, 5000, sha("1,15,3\n17,15,1\n"), sha("x a b c y é"))
    assert tuple(digests[1])[1:] == (0, None, None, None, None, sha(""), sha(""))
    runs = plain_runs(texts[6].encode().split())
    assert digests[6].runs_sha256 == sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)) and runs

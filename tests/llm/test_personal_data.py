import random
import re

from pyspark.sql import functions as F

from fleetpulse.llm import personal_data as pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((kind, *m.span()))
    return out


# Invented values for the test; none belongs to anyone.
PARTS = ["a.b@mail.example.com", "@", "x@y", "é", "😀 ", " ", "\n", "word", "4111111111111111", "4111 1111 1111 1111",
         "12345678", "10.20.30.40", "300.1.1.1", "0010.2.3.4", "+1 (826) 555-4081", "+49 30 1234567", ".", "-", "1",
         "999999999999999999999", "user_1%x+y@sub-1.example.org", "card ", "(020) 555-1234", "+"]


def test_strict_spans_match_plain_patterns(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [None, "", "1" * 40_000, "a" * 60_000 + "@b.co", "a@b" + ".c" * 20_000, "1-" * 30_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    model = pii.fit(df)
    rows = pii.find_spans(df, model).withColumn("masked", pii.mask(F.col("text"), F.col("spans"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.spans if not s.added] == plain_spans(r.text), r.text
        out, at = "", 0
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in r.spans):
            if start >= at:
                out += f"{r.text[at:start]}[{kind}]"
            at = max(at, end)
        assert r.masked == (None if r.text is None else out + r.text[at:])


def test_adjacent_values_are_added(spark):
    text = "see 4111111111111111 5500000000000004 and +1 (826) 555-4081 190.137.223.204 now"
    df = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    spans = pii.find_spans(df, pii.fit(df)).first().spans
    assert {(s.kind, text[s.start : s.end]) for s in spans if s.added} == {
        ("card", "4111111111111111"), ("card", "5500000000000004"), ("phone", "+1 (826) 555-4081")}
    assert pii.find_spans(df.limit(0), pii.fit(df.limit(0))).count() == 0


def test_reliable_labelers_are_recognised():
    # Two good labelers, one useless, one that is usually wrong about false values.
    rng = random.Random(4)
    counts = {}
    for _ in range(20_000):
        true = rng.random() < 0.4
        votes = tuple(rng.random() < p for p in ((0.95, 0.9, 0.5, 0.9) if true else (0.05, 0.1, 0.5, 0.6)))
        counts[votes] = counts.get(votes, 0) + 1
    rates, chances = pii.estimate(counts.items())
    assert rates[0][0] > 0.9 > 0.15 > rates[0][1]
    assert abs(rates[2][0] - rates[2][1]) < 0.1
    weights = pii.train(list(counts.items()), chances)
    assert weights[1] > 2 and abs(weights[3]) < 0.6


def test_traits_decide_where_votes_are_split(spark):
    # Invented numbers.  The last two have the same two votes; only the sign before the value tells them apart.
    clear = ["call (826) 555-4081 now"] * 60 + ["part a/(826) 555-4081x"] * 60
    split = ["tel.(826) 555-4082", "tel/(826) 555-4083"]
    df = spark.createDataFrame(list(enumerate(clear + split)), "doc_id long, text string")
    found = pii.find_spans(df, pii.fit(df)).where(F.col("doc_id") >= len(clear)).orderBy("doc_id").collect()
    assert [[s.kind for s in r.spans] for r in found] == [["phone"], []]


def test_numbers_that_fail_their_checksum_are_not_added(spark):
    # Invented card numbers; every second one has a wrong last digit.
    texts = [f"paid with {n}, thanks" for n in ("4111111111111111", "4111111111111112", "9111111111111112") for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pii.find_spans(df, pii.fit(df)).where(F.size("spans") > 0)
    assert {r.text for r in found.collect()} == {"paid with 4111111111111111, thanks"}

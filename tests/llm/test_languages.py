import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import languages as lid


def counted(texts, lang="x"):
    keys, n = np.unique(lid.trigrams(texts)[0], return_counts=True)
    return pd.DataFrame({"lang": lang, "key": keys.view(np.int64), "n": n})


def test_trigrams_ignore_everything_but_letters():
    keys, ends = lid.trigrams(["Ab, 12 c", None, "12 !", "é"])
    decode = lambda k: tuple(int(k) >> s & 0x1FFFFF for s in (42, 21, 0))
    a, b, c, e = map(ord, "abcé")
    assert list(map(decode, keys)) == [(0, 0, a), (0, a, b), (a, b, 32), (b, 32, c), (0, 0, e)]
    assert list(ends) == [4, 4, 4, 5]


def test_probabilities_of_a_context_sum_to_one():
    c = counted(["abracadabra abba", "cab"])
    model = lid.LanguageModel(c["key"].to_numpy().view(np.uint64), c["n"].to_numpy())
    for first, second in ("ab", "ra", "zz", "bz"):
        keys = np.uint64(ord(first) << 42 | ord(second) << 21) + np.arange(0x110000, dtype=np.uint64)
        assert model.probability(keys).sum() == pytest.approx(1)


def test_pruned_models_keep_whole_totals(spark):
    texts = ["abracadabra abba", "cab", "abracadabra"]
    counts = spark.createDataFrame(counted(texts))
    whole, pairs = (t.toPandas() for t in lid.model_tables(counts, 10**6))
    pruned = lid.model_tables(counts, 8)[0].toPandas()
    assert 0 < len(pruned) <= 8 < len(whole) and pruned["n"].min() > 1
    keys = counted(texts)["key"].to_numpy().view(np.uint64)
    full = lid.LanguageModel(keys, counted(texts)["n"].to_numpy()).probability(keys)
    assert lid.LanguageModel(whole["key"].to_numpy().view(np.uint64), whole["n"].to_numpy(), pairs).probability(keys) == pytest.approx(full)
    cut = lid.LanguageModel(pruned["key"].to_numpy().view(np.uint64), pruned["n"].to_numpy(), pairs).probability(keys)
    assert (cut <= full + 1e-12).all() and cut[np.isin(keys, pruned["key"].to_numpy().view(np.uint64))] == pytest.approx(
        full[np.isin(keys, pruned["key"].to_numpy().view(np.uint64))])


def test_a_rare_language_is_recognised_beside_large_ones(spark):
    # Made-up texts: two languages of many different words, and a third with two documents.
    rng = np.random.default_rng(1)
    words = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    rows = [(words("abcdefghijkl", 300), "aa") for _ in range(40)] + [(words("ghijklmnopqr", 300), "bb") for _ in range(40)]
    rows += [("uvwx uvw xwv", "cc"), ("uvw xwvu", "cc")]
    model = lid.fit(spark.createDataFrame(rows, "text string, lang string"), model_trigrams=50)
    asked = spark.createDataFrame([("xwv uvw",)], "text string")
    assert asked.select(lid.identify(F.col("text"), model, spark).alias("p")).first().p.lang == "cc"


def test_held_out_documents(spark, sf001):
    out = lid.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = out.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts(spark):
    rows = [(i, t, l) for i, (t, l) in enumerate([
        ("the cat and the dog", "en"), ("der hund und die katze", "de"), ("x", None), (None, "en"), ("", "de"),
        ("12 34!", "en"), ("the cat " * 40_000, "en"), ("日本", None)])]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    model = lid.fit(docs)
    got = {r.id: r.p for r in docs.select("id", lid.identify(F.col("text"), model, spark).alias("p")).collect()}
    assert [got[i].lang for i in (0, 1, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "en"]
    assert got[2].lang in ("en", "de") and all(0 <= p.score <= 1 for p in got.values())
    strict = docs.select(lid.identify(F.col("text"), model, spark, 1.1).alias("p")).collect()
    assert {r.p.lang for r in strict} == {"und"}
    empty = lid.fit(docs.limit(0))
    assert {r.p.lang for r in docs.select(lid.identify(F.col("text"), empty, spark).alias("p")).collect()} == {"und"}

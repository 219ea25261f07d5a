import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.quality import beyond_chance, fit_text_model, good_documents, origin_priors, poor_labels, score


def corpus(spark, n=1200, seed=3):
    """Made-up prose; a third of the documents insult, shout or repeat themselves."""
    rng = random.Random(seed)
    vocabulary = [f"wo{chr(97 + i % 26)}{i}" for i in range(300)]
    docs, labels = [], []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        kind = rng.choice(["good", "good", "good", "good", "toxic", "loud"])
        if kind == "toxic":
            words[5:5] = rng.sample(["nitwit", "blockhead", "numskull"], 2)
        text = " ".join(words).upper() + "!!!" if kind == "loud" else " ".join(words)
        docs.append((i, text, f"site{i % 7}", "en", 1.0))
        labels.append((i, int(kind != "loud"), int(kind == "toxic")))
    return (spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, prior double"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_documents_are_judged_well(spark):
    docs, labels = corpus(spark)
    kept = {r.doc_id for r in good_documents(docs, labels.where("doc_id < 800")).collect()}
    poor = {r.doc_id for r in poor_labels(labels).where("poor").collect()}
    held = set(range(800, 1200))
    assert len(held & poor - kept) >= 0.97 * len(held & poor)
    assert len((held - poor) & kept) >= 0.97 * len(held - poor)


def test_words_that_no_good_document_has_are_telling(spark):
    # Made-up texts: "nitwit" is in 20 of 200 poor documents and in no good one.
    rows = [("plain words " + ("nitwit" if i < 20 else "here"), None, i < 200) for i in range(800)]
    model = fit_text_model(spark.createDataFrame(rows, "text string, section string, poor boolean"))
    with_word, without = model.evidence(pd.Series(["plain words nitwit", "plain words person"]))
    assert with_word > without + 2


def test_words_of_a_small_language_are_telling(spark):
    # Made-up texts: "nitwit" is in 6 of the 12 poor documents of the small language.
    rows = [(f"plain words {i}", "large", i % 2 == 0) for i in range(2000)]
    rows += [(f"other speech {'nitwit' if i < 6 else i}", "small", i < 12) for i in range(200)]
    model = fit_text_model(spark.createDataFrame(rows, "text string, section string, poor boolean"))
    with_word, without = model.evidence(pd.Series(["other speech nitwit", "other speech person"]))
    assert with_word > without + 1


def test_share_of_chance_finds_is_bounded():
    rng = np.random.default_rng(1)
    chance, real = rng.standard_normal(20_000) ** 2, rng.standard_normal(500) + 6
    chosen = beyond_chance(np.concatenate([chance, real**2]), 0.05)
    assert chosen[20_000:].mean() > 0.95 and chosen[:20_000].sum() < 60
    assert not beyond_chance(chance[:5], 0.0).any() and len(beyond_chance(chance[:0])) == 0


def test_sparse_groups_lean_on_their_site(spark):
    rows = ([("bad", "x", 5.0)] * 400 + [("bad", "y", -5.0)] + [("fine", "x", -5.0)] * 400
            + [("mixed", None, e) for e in (5.0, -5.0) * 100] + [(None, None, -5.0)])
    got = {(r.site, r.section): r.prior
           for r in origin_priors(spark.createDataFrame(rows, "site string, section string, evidence double")).collect()}
    assert got["bad", "x"] > 0.95 and got["fine", "x"] < 0.05
    assert 0.3 < got["bad", "y"] < got["bad", "x"]
    assert got["mixed", None] == pytest.approx(0.5, abs=0.05)
    assert len(got) == 5


def test_odd_rows(spark):
    docs, labels = corpus(spark, 60)
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, "en", 2.0), (1, "", None, "en", 2.0)], docs.schema)
    marks = labels.unionByName(spark.createDataFrame([(1, None, None), (10**9, 0, 1)], labels.schema))
    out = score(docs.unionByName(odd), poor_labels(marks))
    assert out.columns == [*docs.columns, "poor_probability"]
    assert out.where(F.col("poor_probability").between(0, 1)).count() == 63
    assert score(docs, poor_labels(labels.limit(0))).count() == 60
    assert score(docs.limit(0), poor_labels(labels)).count() == 0

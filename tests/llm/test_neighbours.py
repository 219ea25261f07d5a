import numpy as np
import pytest

from fleetpulse.llm import neighbours as nn


def plain(vectors, query_id, k=10):
    """All distances, sorted."""
    query = np.array(vectors[query_id], float)
    found = [(float(np.sqrt(((np.array(v, float) - query) ** 2).sum())), i) for i, v in vectors.items() if i != query_id]
    return sorted(found)[:k]


def test_quantile():
    assert nn.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)


def test_recall_on_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in rows}
    got = {}
    for r in nn.embedding_neighbours(spark, sf001).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(got) == {i for i in vectors if i % 100 == 0}
    hits = [len({i for _, i in got[q]} & {i for _, i in plain(vectors, q)}) for q in got]
    assert sum(hits) >= 0.95 * 10 * len(got)
    for q, found in got.items():
        assert all(s == pytest.approx(np.linalg.norm(np.array(vectors[q], float) - np.array(vectors[i], float))) for s, i in found)


def test_ties_odd_vectors_and_split_blocks(spark, monkeypatch):
    monkeypatch.setattr(nn, "SLICE_ROWS", 3)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.standard_normal(12)], "x") for i in range(150)]
    rows += [(i, [1.0] * 12, "x") for i in range(200, 290)]
    good = {i: v for i, v, _ in rows}
    nan = float("nan")
    rows += [(900, None, "x"), (901, [], "x"), (902, [0.0] * 12, "x"), (903, [nan] * 12, "x"), (904, [1.0, None], "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in nn.nearest(df, df.where("vec_id % 20 = 0 or vec_id >= 900"), part_rows=50).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == {i for i in good if i % 20 == 0}
    assert got[220] == list(range(200, 210)) and got[200] == list(range(201, 211))
    assert nn.nearest(df.limit(0), df).count() == 0


def test_many_parts_keep_recall_and_repeats_count_once(spark):
    rng = np.random.default_rng(2)
    centres = 3 * rng.standard_normal((40, 24))
    vectors = {i: (centres[i % 40] + rng.standard_normal(24)).tolist() for i in range(4000)}
    rows = [*vectors.items(), *((i, v) for i, v in vectors.items() if i % 7 == 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nn.nearest(df, df.where("vec_id % 70 = 0"), part_rows=100).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    assert len(got) == 58 and all(sorted(r for r, _ in f) == list(range(1, 11)) and len({i for _, i in f}) == 10 for f in got.values())
    assert sum(len({i for _, i in f} & {i for _, i in plain(vectors, q)}) for q, f in got.items()) >= 0.95 * 10 * len(got)


def test_upper_tree_puts_every_point_in_one_part():
    points = np.random.default_rng(3).standard_normal((1000, nn.DIMENSIONS))
    points[:300] = 0.5
    tree = nn.UpperTree.fit(points, 20)
    names, sizes = np.unique(tree.part(points), return_counts=True)
    assert len(names) == 20 and (tree.child[names] == -1).all() and sorted(sizes)[-2] < 120
    assert set(nn.UpperTree.fit(points[:0], 5).part(points)) == {0}

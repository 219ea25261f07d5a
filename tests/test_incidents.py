import datetime as dt
import random

import numpy as np

from fleetpulse.operators import incidents


def test_close_points_match_brute_force():
    rng = np.random.default_rng(1)
    for size in (1, 5, 200):
        a, b, n = rng.integers(0, 50, size), rng.integers(0, 50, size), rng.integers(1, 4, size)
        near = (abs(a[:, None] - a) <= 7) & (abs(b[:, None] - b) <= 7)
        assert (incidents.count_close(a, b, n, 7) == near @ n).all()


def test_many_cells_are_counted_at_once(spark):
    rng = np.random.default_rng(3)
    cells = np.sort(np.concatenate([rng.integers(0, 60, 300), np.full(400, 70)]))
    a, b, n = rng.integers(0, 50, 700), rng.integers(0, 50, 700), rng.integers(1, 4, 700)
    near = (abs(a[:, None] - a) <= 7) & (abs(b[:, None] - b) <= 7) & (cells[:, None] == cells)
    assert (incidents.count_close_in_cells(cells, a, b, n, 7) == near @ n).all()
    # Silences far apart lie in cells of their own.
    start = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(f"g{i}", start + dt.timedelta(hours=i), start + dt.timedelta(hours=i + 9), 32_400) for i in range(40)]
    silences = spark.createDataFrame(rows, "gateway string, silent_from timestamp, silent_to timestamp, silent_seconds long")
    assert {r.together for r in incidents.shared_outages(silences).collect()} == {0}


def test_an_outage_of_the_whole_fleet(spark):
    rng = random.Random(2)
    start = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)
    seconds = [(rng.choice([0, 599, 600, 601, 1800, 90_000]), rng.choice([40_000, 40_600, 40_601, 130_000, 200_000])) for _ in range(300)]
    spans = [(a, b) for a, b in seconds if a < b]
    rows = [(f"g{i}", start + dt.timedelta(seconds=a), start + dt.timedelta(seconds=b), b - a) for i, (a, b) in enumerate(spans)]
    silences = spark.createDataFrame(rows, "gateway string, silent_from timestamp, silent_to timestamp, silent_seconds long")
    got = {r.gateway: (r.overlapping, r.together) for r in incidents.shared_outages(silences).collect()}
    for i, (a, b) in enumerate(spans):
        others = [s for j, s in enumerate(spans) if j != i]
        overlapping = sum(c < b and a < d for c, d in others)
        assert got[f"g{i}"] == (overlapping, sum(abs(a - c) <= 600 and abs(b - d) <= 600 for c, d in others))
    assert len(got) == len(spans) and incidents.shared_outages(silences.limit(0)).count() == 0

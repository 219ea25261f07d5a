import datetime as dt
import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fleetpulse.operators import capture_health, oven_health
from fleetpulse.plans.reference import reference_sql
from fleetpulse.sources.schemas import PAYLOAD_FIELDS
from fleetpulse.sources.tables import capture_records
from fleetpulse.sources.tables import machine_events as read_events
from tests.compare import duck
from tests.conftest import data_root

START = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def test_shifts_match_an_exhaustive_search():
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randint(1, 9)
        y = np.array([rng.gauss(1 if i < n // 2 else rng.choice([1, 3]), 0.1) for i in range(n)])
        price = 4 * math.log(n) * (np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0)
        cost = lambda cuts: sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip((0, *cuts), (*cuts, n))) + price * len(cuts)
        best = min((c for k in range(n) for c in combinations(range(1, n), k)), key=lambda c: (round(cost(c), 9), len(c)))
        assert oven_health.split_at_shifts(y) == list(zip((0, *best), (*best, n)))
    assert oven_health.split_at_shifts(np.ones(50)) == [(0, 50)]
    assert oven_health.split_at_shifts(np.r_[np.ones(20), np.full(20, 2.0)]) == [(0, 20), (20, 40)]


def test_line_below_matches_all_pairs():
    rng = random.Random(5)
    for _ in range(200):
        points = [(x, rng.randint(0, 20)) for x in sorted(rng.sample(range(30), rng.randint(1, 8)))]
        at = Fraction(sum(x for x, _ in points), len(points))
        lines = [(Fraction(b[1] - a[1], b[0] - a[0]), a) for a, b in combinations(points, 2)] + [(Fraction(0), p) for p in points]
        below = [(y + s * (at - x), -abs(s), s) for s, (x, y) in lines if all(q >= y + s * (p - x) for p, q in points)]
        value, _, slope = max(below)
        assert capture_health.line_below(capture_health.lower_edge(points), at) == (float(value), float(slope))


def test_planted_clock_errors_are_recovered(spark):
    rng = random.Random(6)
    rows = []
    for sender, behind, drift in [("dev-a", 30.0, 2.0), ("dev-b", -4.0, 0.0)]:
        for i in range(2000):
            arrived = START + dt.timedelta(seconds=i * 600)
            delay = 0.0 if i % 50 == 0 else rng.expovariate(0.1)
            seen = arrived - dt.timedelta(seconds=behind + drift * i * 600 / 86400 + delay)
            body = f'{{"message_type": "device_heartbeat", "device_id": "{sender}", "timestamp": "{seen:%Y-%m-%dT%H:%M:%S.%fZ}"}}'
            rows.append((0, len(rows), "x", f"{arrived:%m/%d/%Y %I:%M:%S %p}", body))
    rows += [(0, 9999, "x", "never", rows[0][-1]), (0, 10_000, "x", rows[0][3], "no json")]
    records = spark.createDataFrame(rows, "hub_partition int, sequence_number long, blob_hour string, enqueued_time_utc string, body string")
    got = {r.sender: r for r in capture_health.clock_errors(records).collect()}
    middle = 1999 * 600 / 2 / 86400
    assert got.keys() == {"dev-a", "dev-b"} and got["dev-a"].records == 2000
    assert got["dev-a"].seconds_behind == pytest.approx(30 + 2 * middle, abs=0.01)
    assert got["dev-a"].drift_per_day == pytest.approx(2, abs=0.01)
    assert got["dev-b"].seconds_behind == pytest.approx(-4, abs=0.01)


def events(spark, rows):
    """Machine events from ``(device, time, payload fields)``."""
    body = ", ".join(f"{f}: string" for f in PAYLOAD_FIELDS)
    schema = f"device_id string, em_id string, timestamp string, body struct<type: string, version: string, device_type: string, body: struct<{body}>>"
    made = [(d, "g", f"{t:%Y-%m-%dT%H:%M:%SZ}", ("machine_event", "1", "oven", tuple(p.get(f) for f in PAYLOAD_FIELDS))) for d, t, p in rows]
    return spark.createDataFrame(made, schema)


def test_planted_energy_rates_are_recovered(spark):
    rng, rates, rows = random.Random(7), {"off": 0.1, "ready": 2.0, "cooking": 6.0}, []
    for oven in range(12):
        for day in range(8):
            t, end = START + dt.timedelta(days=day), START + dt.timedelta(days=day, hours=23)
            used = 0.0
            while t < end:
                state, hours = rng.choice(list(rates)), min(rng.randint(1, 5), (end - t).total_seconds() / 3600)
                rows.append((f"OVN-{oven}", t, {"event": "op", "op_id": "oven_state", "c": "1", "state": state}))
                used, t = used + rates[state] * hours, t + dt.timedelta(hours=hours)
            rows.append((f"OVN-{oven}", t, {"event": "op", "op_id": "oven_state", "c": "1", "state": "off"}))
            used += rates["off"] * 1
            rows.append((f"OVN-{oven}", end, {"event": "sys", "event_id": "pwr_rpt", "tot_energy": str(round(used, 3))}))
    got = {r.state: r.rate for r in oven_health.energy_by_state(events(spark, rows)).collect()}
    assert got == pytest.approx(rates, abs=0.1)
    assert oven_health.energy_by_state(events(spark, rows).limit(0)).count() == 0


def test_survival_counts_ovens_that_have_not_failed(spark):
    fault, ready = ({"event": "op", "op_id": "oven_state", "c": "1", "state": s} for s in ("fault", "ready"))
    day = lambda d: START + dt.timedelta(days=d)
    rows = [(o, day(0), ready) for o in "abc"] + [("a", day(1), fault), ("b", day(2), ready), ("c", day(3), fault), ("c", day(9), ready)]
    types = spark.createDataFrame([("",), ("x",)], "prefix string")
    got = [tuple(r) for r in oven_health.fault_survival(events(spark, rows), types).orderBy("day").collect()]
    assert got == [("", 1, 3, 1, pytest.approx(2 / 3)), ("", 3, 1, 1, 0.0)]


DAILY_RATIOS = """
WITH c AS (SELECT device_id, substring(eventtime, 1, 10) AS day, cook_durn, (cook_type, recipe_group, recipe_subgroup, cook_qty) AS recipe
           FROM ({cook_starts}) WHERE cook_durn > 0 AND try_cast(substring(eventtime, 1, 10) AS DATE) IS NOT NULL
             AND regexp_full_match(substring(eventtime, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND substring(eventtime, 1, 4) <> '1970'),
r AS (SELECT *, cook_durn / median(cook_durn) OVER (PARTITION BY recipe::VARCHAR) AS ratio FROM c),
d AS (SELECT device_id, day, median(ratio) AS y FROM r GROUP BY 1, 2)
SELECT device_id, count(*), sum(y) FROM d GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_levels_cover_all_days_of_each_oven(spark, folder):
    root = f"{data_root()}/{folder}"
    want = {d: (n, pytest.approx(y)) for d, n, y in duck(root).execute(DAILY_RATIOS.format(cook_starts=reference_sql("cook_start_events"))).fetchall()}
    got, last = {}, {}
    for r in sorted(oven_health.cook_time_shifts(read_events(spark, root)).collect(), key=lambda r: (r.device_id, r.from_date)):
        n, y = got.get(r.device_id, (0, 0.0))
        got[r.device_id] = n + r.days, y + r.days * r.level
        assert last.get(r.device_id, dt.date.min) < r.from_date <= r.to_date
        last[r.device_id] = r.to_date
    assert got and got == want


def test_odd_records_give_finite_results(spark):
    root = f"{data_root()}/odd"
    for r in capture_health.clock_errors(capture_records(spark, root)).collect():
        assert r.records > 0 and math.isfinite(r.seconds_behind) and math.isfinite(r.drift_per_day)
    assert all(math.isfinite(r.rate) for r in oven_health.energy_by_state(read_events(spark, root)).collect())

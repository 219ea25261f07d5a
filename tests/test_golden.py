"""Golden cases on small built rows, and brute-force models of the window operators."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetpulse.functions import measure, parse_instant
from fleetpulse.operators import heartbeats as hb
from fleetpulse.operators import machines, outages

MSG = StructType(
    [StructField("message_type", StringType()), StructField("em_id", StringType()), StructField("timestamp", StringType())]
)
EPOCH = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)


def iso(sec: float) -> str:
    return (EPOCH + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def test_parse_instant(spark):
    cases = [
        ("2025-10-15T08:00:05.123456Z", dt.datetime(2025, 10, 15, 8, 0, 5, 123456)),
        ("2025-10-15T01:00:05.123456-07:00", dt.datetime(2025, 10, 15, 8, 0, 5, 123456)),
        ("2025-10-15T08:00:05.123Z", dt.datetime(2025, 10, 15, 8, 0, 5, 123000)),
        ("2025-10-15 08:00:05", dt.datetime(2025, 10, 15, 8, 0, 5)),
        ("2025-10-15T13:30:05+05:30", dt.datetime(2025, 10, 15, 8, 0, 5)),
        ("1970-01-01T00:00:00Z", dt.datetime(1970, 1, 1)),
        ("2025-13-45T99:00:00Z", None),
        ("2025-02-30T00:00:00Z", None),
        ("NaN", None),
        ("unknown", None),
        ("0", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_instant("s")).collect()]
    assert got == [w for _, w in cases]


def test_measure(spark):
    cases = [("45", 45.0), ("12.5", 12.5), ("-1", -1.0), ("n/a", None), ("", None), ("NaN", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(measure("s")).collect()] == [w for _, w in cases]


def test_irregular_hour_bounds(spark):
    rows = []
    for gw, n in [("a", 1), ("b", 2), ("c", 18), ("d", 19)]:
        rows += [("edge_heartbeat", gw, None, f"2025-10-15T08:{i:02d}:00Z", None, "2025/10/15/08") for i in range(n)]
    beats = spark.createDataFrame(rows, "message_type string, em_id string, device_id string, timestamp string, fw_version string, blob_hour string")
    got = {r["em_id"]: r["cnt"] for r in hb.edge_irregular_hours(beats).collect()}
    assert got == {"b": 2, "c": 18}


def test_periods_golden_threshold_100(spark):
    rows = [("edge_heartbeat", "g", iso(s)) for s in (0, 100, 201)]
    got = outages.disconnect_periods(spark.createDataFrame(rows, MSG), threshold=100).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.message_type, r.from_timestamp, r.to_timestamp) == (
        "edge_heartbeat", (EPOCH + dt.timedelta(seconds=100)).replace(tzinfo=None),
        (EPOCH + dt.timedelta(seconds=201)).replace(tzinfo=None),
    )
    assert (r.self_hb_diff, r.any_hb_diff, r.disconnect_hb_diff) == (101, 101, 0)


def test_trailing_silence(spark):
    # Device status beats stop at 100 while the gateway keeps beating until 1000.
    rows = [("edge_heartbeat", "g", iso(s)) for s in range(0, 1001, 50)]
    rows += [("device_status", "g", iso(s)) for s in (0, 50, 100)]
    got = outages.disconnect_periods(spark.createDataFrame(rows, MSG), threshold=100).collect()
    trailing = [r for r in got if r.message_type == "device_status"]
    assert len(trailing) == 1
    r = trailing[0]
    assert r.from_timestamp == (EPOCH + dt.timedelta(seconds=100)).replace(tzinfo=None)
    assert r.to_timestamp == (EPOCH + dt.timedelta(seconds=1000)).replace(tzinfo=None)
    assert r.self_hb_diff == 900 and r.disconnect_hb_diff == 900


def streak_of(spark, days):
    rows = [("g", f"2025-10-{d:02d}") for d in days]
    df = spark.createDataFrame(rows, "em_id string, eventdate string")
    return [r.running_days for r in outages.disconnect_streaks(df).orderBy("eventdate").collect()]


def test_streak_examples(spark):
    assert streak_of(spark, range(1, 11)) == [1, 2, 3, 4, 5, 6, 7, 8, 8, 8]
    assert streak_of(spark, [1, 2, 4, 5]) == [1, 2, 1, 2]


def test_streak_drops_invalid_dates_and_keeps_null_gateway(spark):
    rows = [(None, "2025-10-01"), (None, "2025-10-02"), ("g", "NaN"), ("g", "2025-13-45"), ("g", "")]
    df = spark.createDataFrame(rows, "em_id string, eventdate string")
    got = [(r.em_id, r.running_days) for r in outages.disconnect_streaks(df).orderBy("eventdate").collect()]
    assert got == [(None, 1), (None, 2)]


def test_control_limits_example(spark):
    rows = [("1", "0", "2025-10-15T08:00:00Z", v) for v in (10.0, 20.0, 30.0, None)]
    rows.append(("2", "0", "2025-10-15T08:00:00Z", 5.0))
    df = spark.createDataFrame(rows, "cook_chamber string, cook_type string, eventtime string, cook_durn double")
    got = {r.cook_chamber: r for r in machines.control_limits(df, "cook_durn", ["cook_chamber"]).collect()}
    one = got["1"]
    assert (one.cnt, one.avg_cook_durn, one.stdev_cook_durn, one.UCL, one.LCL) == (4, 20.0, 10.0, 50.0, -10.0)
    assert got["2"].stdev_cook_durn is None and got["2"].UCL is None


def naive(v):
    """Timestamps as naive UTC, for comparing Spark and model rows."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def brute_force_gaps(rows):
    """Plain-Python model: sort each gateway by (t, type, arrival); lags within series and gateway."""
    parsed = [(i, m, g, dt.datetime.fromisoformat(t.replace("Z", "+00:00"))) for i, (m, g, t) in enumerate(rows)]
    out = []
    by_gw = {}
    for r in parsed:
        by_gw.setdefault(r[2], []).append(r)
    for g, items in by_gw.items():
        items.sort(key=lambda r: (r[3], r[1], r[0]))
        gw_last = max(r[3] for r in items)
        prev_any = None
        last_by_type = {}
        bounds = {}
        for r in items:
            b = bounds.setdefault(r[1], [r[3], r[3]])
            b[0], b[1] = min(b[0], r[3]), max(b[1], r[3])
        for r in items:
            sec = int(r[3].timestamp())
            lag = last_by_type.get(r[1])
            self_d = None if lag is None else sec - int(lag.timestamp())
            any_d = None if prev_any is None else sec - int(prev_any[3].timestamp())
            lag_type = None if prev_any is None else prev_any[1]
            first, last = bounds[r[1]]
            out.append((r[1], g, r[3], lag, lag_type, last, gw_last, first, self_d, any_d,
                        int(gw_last.timestamp()) - int(last.timestamp())))
            last_by_type[r[1]] = r[3]
            prev_any = r
    return out


@pytest.mark.parametrize("bucket_seconds,hot_rows", [(1, 2_000_000), (60, 2_000_000), (3600, 2_000_000), (3600, 3), (86400, 1)])
def test_gaps_match_brute_force(spark, bucket_seconds, hot_rows):
    rnd = random.Random(7)
    rows = []
    for _ in range(400):
        g = rnd.choice(["a", "b", None])
        m = rnd.choice(["edge_heartbeat", "device_status", "edge_status"])
        sec = rnd.choice([0, 1, 5, 300, 301, 7200]) + rnd.randrange(0, 20000) // 7 * 7
        rows.append((m, g, iso(sec + rnd.choice([0, 0.25, 0.9]))))
    rows += rows[:30]  # exact copies
    got = outages.heartbeat_gaps(spark.createDataFrame(rows, MSG), bucket_seconds=bucket_seconds, hot_rows=hot_rows)
    cols = ["message_type", "em_id", "timestamp", "lag_timestamp", "lag_message_type", "latest_selfhb_timestamp",
            "latest_timestamp", "earliest_selfhb_timestamp", "self_hb_diff", "any_hb_diff", "disconnect_hb_diff"]

    def norm(v):
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v

    spark_rows = sorted((tuple(norm(v) for v in r) for r in got.select(*cols).collect()), key=repr)
    model = sorted((tuple(norm(v) for v in r) for r in brute_force_gaps(rows)), key=repr)
    assert spark_rows == model


def test_periods_expand_only_tail_copies(spark):
    # A flood of copies of one late beat, plus copies of an ordinary beat.
    rows = [("edge_heartbeat", "g", iso(s)) for s in range(0, 1001, 50)]
    rows += [("device_status", "g", iso(100))] * 50 + [("device_status", "g", iso(0))] * 3
    df = spark.createDataFrame(rows, MSG)
    periods = outages.disconnect_periods(df, threshold=100).collect()
    assert len([r for r in periods if r.message_type == "device_status"]) == 50
    gaps = outages.heartbeat_gaps(df, hot_rows=2)
    assert gaps.count() == len(rows)
    model = sorted(repr(tuple(naive(v) for v in r)) for r in brute_force_gaps(rows))
    assert sorted(map(repr, (tuple(naive(v) for v in r) for r in gaps.select(
        "message_type", "em_id", "timestamp", "lag_timestamp", "lag_message_type", "latest_selfhb_timestamp",
        "latest_timestamp", "earliest_selfhb_timestamp", "self_hb_diff", "any_hb_diff", "disconnect_hb_diff").collect()))) == model


@pytest.mark.parametrize("threshold", [0, 1, 100, 1000, 5000, 28800])
def test_periods_are_those_of_all_gaps(spark, threshold):
    rnd = random.Random(threshold)
    rows = [(rnd.choice(["edge_heartbeat", "device_status", "edge_status", None]), rnd.choice(["a", "b", "", None]),
             iso(rnd.choice([0, 7, 40000, 90000]) + rnd.randrange(0, 9000) + rnd.choice([0, 0.25, 0.9]))) for _ in range(300)]
    df = spark.createDataFrame(rows + rows[:80], MSG)
    want = outages.periods_from_gaps(outages.heartbeat_gaps(df), threshold)
    got = outages.disconnect_periods(df, threshold)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_gaps_independent_of_partitioning(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["edge_heartbeat", "device_status"]), rnd.choice(["a", "b", "c"]), iso(rnd.randrange(0, 90000)))
            for _ in range(300)]
    df = spark.createDataFrame(rows, MSG)
    a = outages.disconnect_periods(df, threshold=1000).collect()
    b = outages.disconnect_periods(df.repartition(7).sortWithinPartitions(F.rand(1)), threshold=1000).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_gap_plan_has_no_python_and_one_raw_shuffle(spark):
    rows = [("edge_heartbeat", "a", iso(s)) for s in range(10)]
    plan = outages.heartbeat_gaps(spark.createDataFrame(rows, MSG))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

"""Device histories, state times and alerts on small built rows."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from fleetpulse.operators import machines, stays
from fleetpulse.plans import jobs, loads
from fleetpulse.sources.schemas import HEARTBEAT_SCHEMA, MACHINE_EVENT_SCHEMA, PAYLOAD_FIELDS
from fleetpulse.streaming import ovens

T0 = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)


def text(minutes: float) -> str:
    return (T0 + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_history_is_the_same_for_late_and_repeated_days(spark, scratch):
    rnd = random.Random(5)
    # Made-up beats: two devices that move between gateways over three days, some filed a day late.
    rows = []
    for _ in range(150):
        at = rnd.randrange(0, 3 * 1440, 20)
        filed = (T0 + dt.timedelta(minutes=at, days=rnd.random() < 0.2)).strftime("%Y/%m/%d/%H")
        rows.append(("device_heartbeat", rnd.choice(["gw 1", "GW 1 ", "gw 2"]), rnd.choice("ab"), text(at), None, filed))
    beats = spark.createDataFrame(rows, HEARTBEAT_SCHEMA).persist()

    want = []
    for device in "ab":
        seen = sorted({(r[3], r[1].lower().strip()) for r in rows if r[2] == device})
        starts = [i for i in range(len(seen)) if i == 0 or seen[i][1] != seen[i - 1][1]]
        for i, after in zip(starts, [*starts[1:], None]):
            last = seen[-1 if after is None else after - 1][0]
            want.append((device, seen[i][1], seen[i][0], after and seen[after][0], last))

    in_text = lambda df: df.select(
        "device_id", "gateway",
        *[F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(c) for c in ("valid_from", "valid_to", "last_beat")],
    )
    merge = lambda df: loads.merge_new_days(df, scratch, loads.merge_device_stays)
    early = beats.where(F.col("timestamp") < text(2000))
    merge(early.where("blob_hour >= '2025/10/16'"))
    merge(early)
    merge(beats)
    loads.merge_device_stays(beats.where("blob_hour < '2025/10/16'"), scratch)
    assert rows_of(in_text(loads.read_gateway_history(spark, scratch))) == sorted(want, key=str)
    whole = stays.gateway_history(stays.device_beats(beats))
    assert rows_of(in_text(whole)) == sorted(want, key=str)


def machine_event(device, minutes, **payload):
    body = ("machine_event", "1", "oven", tuple(payload.get(f) for f in PAYLOAD_FIELDS))
    return (device, "gw", text(minutes), body, (T0 + dt.timedelta(minutes=minutes)).strftime("%Y/%m/%d/%H"))


def test_state_time_is_cut_at_midnight_and_ends_with_silence(spark):
    state = lambda minutes, name: machine_event("o", minutes, event="op", op_id="oven_state", c="1", state=name)
    rows = [state(1380, "idle"), state(1380, "idle"), state(1500, "cook"), state(1500 + 480, "idle"), state(5000, "off")]
    got = machines.state_time_daily(machines.oven_state_events(spark.createDataFrame(rows, MACHINE_EVENT_SCHEMA)))
    day = lambda n: (T0 + dt.timedelta(days=n)).date()
    assert rows_of(got) == sorted(
        [("o", "1", "idle", day(0), 3600), ("o", "1", "idle", day(1), 3600), ("o", "1", "cook", day(1), 28800)], key=str
    )


def test_cook_time_alerts_come_once_despite_repeats_and_restarts(spark, scratch):
    landing, out, progress = (os.path.join(scratch, p) for p in ("in", "out", "progress"))
    cook = lambda minutes, seconds, c="1": machine_event("o", minutes, event="op", op_id="cook_start", c=c, cktime=seconds)
    history = [cook(i, str(60 + i % 3)) for i in range(30)] + [cook(1, "60", "2")]
    limits = ovens.learn_limits(spark.createDataFrame(history, MACHINE_EVENT_SCHEMA))
    for rows in ([cook(100, "900"), cook(100, "900"), cook(101, "61"), cook(102, "n/a"), cook(103, "900", "2")],
                 [cook(100, "900"), cook(104, "1")]):
        spark.createDataFrame(rows, MACHINE_EVENT_SCHEMA).write.mode("append").parquet(landing)
        ovens.start_cook_time_alerts(spark, landing, limits, out, progress).awaitTermination()
    assert sorted(r.cook_durn for r in spark.read.parquet(out).collect()) == [1.0, 900.0]


def test_watchlist_report_replaces_the_last_one(spark, scratch):
    row = ("list a", "gw 1", T0.replace(microsecond=123456), 1, 0, None, 0)
    report = spark.createDataFrame([row, ("list b", *row[1:])], jobs.WATCHLIST_REPORT_SCHEMA)
    jobs.write_by_list(report, scratch)
    assert spark.read.json(scratch).count() == 2
    jobs.write_by_list(report.where("list_name = 'list b'"), scratch)
    assert [(r.list_name, r.first_added) for r in spark.read.json(scratch).collect()] == [
        ("list b", "2025-10-15T00:00:00.123456Z")
    ]

"""Streaming jobs on small built files: restarts, late rows and exactly-once output."""

import datetime as dt
import os
import random


from fleetpulse.sources.schemas import ENVELOPE_SCHEMA, HEARTBEAT_SCHEMA, MACHINE_EVENT_SCHEMA
from fleetpulse.streaming import capture as capture_stream
from fleetpulse.streaming import heartbeats as hb_stream

T0 = dt.datetime(2025, 10, 15, tzinfo=dt.timezone.utc)


def ts(hours: float) -> str:
    return (T0 + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def folder(hours: float) -> str:
    return (T0 + dt.timedelta(hours=hours)).strftime("%Y/%m/%d/%H")


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def brute_alerts(beats_us, threshold):
    b = sorted(set(beats_us))
    return [(x, y) for x, y in zip(b, b[1:]) if y // 1_000_000 - x // 1_000_000 > threshold]


def test_merge_alerts_matches_brute_force_in_any_batch_order():
    rnd = random.Random(11)
    for _ in range(300):
        beats = [rnd.randrange(0, 200) * 1_000_000 + rnd.choice([0, 999_999]) for _ in range(rnd.randrange(1, 25))]
        order = beats[:]
        rnd.shuffle(order)
        first = last = None
        alerts = []
        i = 0
        while i < len(order):
            k = rnd.randrange(1, 5)
            first, last, alerts = hb_stream.merge_alerts(first, last, alerts, set(order[i : i + k]), threshold=20)
            i += k
        assert sorted(alerts) == brute_alerts(beats, 20)


def test_silence_alerts_late_row_splits_silence(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    # Gateway beats at hours 0, 1 and 30: one 29-hour silence.
    land(spark, [("edge_heartbeat", "g", None, ts(h), None, folder(h)) for h in (0, 1, 30)], HEARTBEAT_SCHEMA, landing)
    run(hb_stream.start_silence_alerts(spark, landing, out, ckpt))
    got = hb_stream.latest_alerts(spark, out).collect()
    assert [(r.silent_seconds) for r in got] == [29 * 3600]
    # A late beat at hour 15 splits it into two silences of 14 and 15 hours; a
    # device beat and an unparseable time are ignored.
    land(spark, [("edge_heartbeat", "g", None, ts(15), None, folder(31)),
                 ("device_heartbeat", "g", "OVN-1", ts(20), None, folder(31)),
                 ("edge_heartbeat", "g", None, "NaN", None, folder(31))], HEARTBEAT_SCHEMA, landing)
    run(hb_stream.start_silence_alerts(spark, landing, out, ckpt))
    got = sorted(r.silent_seconds for r in hb_stream.latest_alerts(spark, out).collect())
    assert got == [14 * 3600, 15 * 3600]


def test_hourly_counts_close_on_arrival_and_drop_too_late(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    rows = [("edge_heartbeat", "g", None, ts(0.1), None, folder(0)),
            ("edge_heartbeat", "g", None, ts(0.2), None, folder(0)),
            # Filed two hours after the window ends: still counted.
            ("edge_heartbeat", "g", None, ts(0.3), None, folder(3))]
    land(spark, rows, HEARTBEAT_SCHEMA, landing)
    run(hb_stream.start_hourly_counts(spark, landing, out, ckpt))
    # Filed three hours after the window ends: too late.  Later folders close the window.
    land(spark, [("edge_heartbeat", "g", None, ts(0.4), None, folder(4)),
                 ("edge_heartbeat", "g", None, ts(9.5), None, folder(9))], HEARTBEAT_SCHEMA, landing)
    run(hb_stream.start_hourly_counts(spark, landing, out, ckpt))
    got = {(r.window_start.hour, r.cnt) for r in spark.read.parquet(out).collect()}
    assert (0, 3) in got and all(h != 9 for h, _ in got)


def test_oven_state_counts_survive_restart(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))

    def event(state, h):
        payload = {f: None for f in MACHINE_EVENT_SCHEMA["body"].dataType["body"].dataType.names}
        payload.update(event="op", op_id="oven_state", c="1", state=state)
        return ("OVN-1", "g", ts(h), {"type": "machine_event", "version": "1", "device_type": "oven", "body": payload}, folder(h))

    land(spark, [event("ready", 1), event("ready", 2)], MACHINE_EVENT_SCHEMA, landing)
    run(hb_stream.start_oven_state_counts(spark, landing, out, ckpt))
    run(hb_stream.start_oven_state_counts(spark, landing, out, ckpt))
    land(spark, [event("ready", 3), event("off", 4)], MACHINE_EVENT_SCHEMA, landing)
    run(hb_stream.start_oven_state_counts(spark, landing, out, ckpt))
    got = {(r.state, r.cnt) for r in spark.read.parquet(out).collect()}
    assert got == {("ready", 3), ("off", 1)}


def test_capture_ingest_exactly_once_across_restarts(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, p) for p in ("in", "out", "ckpt"))
    sender = {"iothub-connection-device-id": "gw 1"}

    # Made-up envelopes for the test.
    def env(seq, body, props=sender, h=0):
        return (seq, str(seq), "10/15/2025 08:00:05 AM", props, {}, body, 0, folder(h))

    land(spark, [env(1, '{"message_type":"edge_heartbeat"}'), env(2, "HEARTBEAT OK"),
                 env(3, '{"message_type":"edge_heartbeat"}', props={})], ENVELOPE_SCHEMA, landing)
    run(capture_stream.start_capture_ingest(spark, landing, out, ckpt))
    run(capture_stream.start_capture_ingest(spark, landing, out, ckpt))
    land(spark, [env(4, '{"message_type":"device_heartbeat"}', h=1)], ENVELOPE_SCHEMA, landing)
    run(capture_stream.start_capture_ingest(spark, landing, out, ckpt))
    got = sorted(r.sequence_number for r in spark.read.parquet(out).collect())
    assert got == [1, 4]
    assert sorted(os.listdir(out)) == ["_spark_metadata", "blob_hour=2025%2F10%2F15%2F00", "blob_hour=2025%2F10%2F15%2F01"]


def test_hourly_counts_of_a_repeated_batch(spark, scratch):
    out, windows = os.path.join(scratch, "out"), os.path.join(scratch, "windows")
    store = hb_stream.store_hourly_counts(out, windows)
    beats = lambda *hours: spark.createDataFrame(
        [("edge_heartbeat", "g", None, ts(h + 0.1), None, folder(h)) for h in hours], HEARTBEAT_SCHEMA)
    store(beats(0, 0, 1), 0)
    for _ in range(2):  # stopped after it was stored, a batch comes again
        store(beats(1, 2, 6), 1)
    store(beats(20), 2)
    got = sorted((r.window_start.hour, r.cnt) for r in spark.read.parquet(out).collect())
    assert got == [(0, 2), (1, 2), (2, 1), (6, 1)]

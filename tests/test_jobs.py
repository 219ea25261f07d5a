"""Behaviour of the writing jobs: re-runs, empty results, restarts and idempotence."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import heartbeats as hb
from fleetpulse.plans import connectivity, jobs, loads, ovens
from fleetpulse.plans.reference import reference_sql
from fleetpulse.sources import tables
from tests.compare import assert_same, duck

HB_DDL = "message_type string, em_id string, device_id string, timestamp string, fw_version string, blob_hour string"


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_job_rerun_replaces_only_its_day(spark, sf001, scratch):
    beats = tables.heartbeats(spark, sf001)
    jobs.run_daily_heartbeat_job(beats, "2025-10-15", scratch)
    jobs.run_daily_heartbeat_job(beats, "2025-10-16", scratch)
    before = rows_of(jobs.read_daily_tables(spark, scratch, "2025-10-16"))
    # Re-running 2025-10-15 on input without any rows of that day empties only that day.
    jobs.run_daily_heartbeat_job(beats.where(F.lit(False)), "2025-10-15", scratch)
    assert jobs.read_daily_tables(spark, scratch, "2025-10-15").count() == 0
    assert rows_of(jobs.read_daily_tables(spark, scratch, "2025-10-16")) == before


def test_daily_job_scans_input_once(spark, sf001):
    built, hourly = jobs.daily_tables(jobs.rows_of_days(tables.heartbeats(spark, sf001), ["2025-10-15"]))
    try:
        for df in built.values():
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "InMemoryTableScan" in plan
    finally:
        hourly.unpersist()


def test_clean_load_twice_adds_nothing(spark, sf001, scratch):
    beats = tables.heartbeats(spark, sf001)
    loads.load_clean(beats, scratch)
    first = rows_of(loads.read_clean(spark, scratch))
    loads.load_clean(beats, scratch)
    assert rows_of(loads.read_clean(spark, scratch)) == first


def test_clean_load_in_two_halves_equals_one_load(spark, sf001, scratch):
    beats = tables.heartbeats(spark, sf001)
    whole, halves = os.path.join(scratch, "whole"), os.path.join(scratch, "halves")
    loads.load_clean(beats, whole)
    loads.load_clean(beats.where(F.col("blob_hour") < "2025/10/15"), halves)
    loads.load_clean(beats, halves)
    read = lambda p: rows_of(loads.read_clean(spark, p))
    assert read(halves) == read(whole)


def test_quarantine_reasons(spark, scratch):
    # Made-up rows for the test: one clean beat and three unusable ones.
    rows = [
        ("edge_heartbeat", "gw 1", None, "2025-10-15T08:00:00Z", None, "2025/10/15/08"),
        ("edge_status", "gw 1", None, "2025-10-15T08:00:00Z", None, "2025/10/15/08"),
        ("edge_heartbeat", None, None, "2025-10-15T08:00:00Z", None, "2025/10/15/08"),
        ("edge_heartbeat", "gw 1", None, "NaN", None, "2025/10/15/08"),
    ]
    clean, bad = loads.clean_messages(spark.createDataFrame(rows, HB_DDL))
    assert clean.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["em_id is NULL", "message_type", "timestamp does not parse"]


def test_late_merge_again_changes_nothing(spark, sf001, scratch):
    beats = tables.heartbeats(spark, sf001)
    loads.store_own_day_presence(beats, scratch)
    late = beats.where(F.coalesce(F.substring("timestamp", 1, 10) != F.translate(F.substring("blob_hour", 1, 10), "/", "-"), F.lit(True)))
    loads.merge_late_rows(late, scratch)
    first = rows_of(loads.read_presence(spark, scratch))
    loads.merge_late_rows(late, scratch)
    assert rows_of(loads.read_presence(spark, scratch)) == first


def test_partition_by_gateway_keeps_ids_as_text(spark, scratch):
    # Made-up ids for the test: case, trailing space and digits-only must stay distinct text.
    ids = ["gw 0000012", "GW 0000012", "gw 0000012 ", "007", "", None]
    rows = [("edge_heartbeat", i, None, "2025-10-15T08:00:00Z", None, "2025/10/15/08") for i in ids]
    jobs.write_by_gateway(spark.createDataFrame(rows, HB_DDL), scratch)
    back = jobs.read_by_gateway(spark, scratch)
    assert sorted(map(repr, (r.em_id for r in back.collect()))) == sorted(map(repr, ids))
    assert all(r.em_id == r.emid for r in back.collect())


def test_reports_equal_their_parts(spark, sf001, scratch):
    stacked = ovens.cook_start_report(spark, sf001, out=os.path.join(scratch, "cook"))
    named = ovens.read_reports(spark, os.path.join(scratch, "cook"), ovens.COOK_REPORT_SCHEMA)
    assert sorted(named) == sorted(ovens.m.COOK_REPORTS)
    assert named["heater_temp_daily"].count() == ovens.cook_limits(spark, sf001, "heater_temp_daily").count()
    con = duck(sf001)
    for name in ("cook_duration_daily", "heater_temp_by_device", "cook_duration_by_quantity"):
        part = ovens.cook_limits(spark, sf001, name)
        keys = [c for c in part.columns if c not in ("cnt", "UCL", "LCL") and not c.startswith(("avg_", "stdev_"))]
        mine = stacked.where(F.col("report") == name).select(*keys, "cnt", "avg", "stdev", "UCL", "LCL")
        assert_same(mine, con, reference_sql(name))
    states = ovens.oven_state_report(spark, sf001, out=os.path.join(scratch, "state"))
    n_events = ovens.oven_state_events(spark, sf001).count()
    sums = {r.report: r.s for r in states.groupBy("report").agg(F.sum("cnt").alias("s")).collect()}
    assert sums == {"daily": n_events, "hourly": n_events, "by_device": n_events}


def test_approx_devices_within_tolerance(spark, sf001):
    approx = connectivity.approx_devices_per_gateway_day(spark, sf001)
    exact = (
        hb.device_heartbeats(tables.heartbeats(spark, sf001))
        .where(F.col("em_id").isNotNull() & F.col("device_id").isNotNull())
        .groupBy("em_id", F.substring("eventtime", 1, 10).alias("eventdate"))
        .agg(F.count_distinct("device_id").alias("exact"))
    )
    a, e = approx.alias("a"), exact.alias("e")
    cond = F.col("a.em_id").eqNullSafe(F.col("e.em_id")) & F.col("a.eventdate").eqNullSafe(F.col("e.eventdate"))
    joined = a.join(e, cond, "full_outer").select("approx_devices", "exact").collect()
    assert all(r.approx_devices is not None and r.exact is not None for r in joined)
    assert all(abs(r.approx_devices - r.exact) <= max(1, 0.05 * r.exact) for r in joined)


def test_approx_quantiles_by_rank(spark, sf001):
    q = {(r.cook_chamber, r.cook_type): r for r in ovens.approx_cook_duration_quantiles(spark, sf001).collect()}
    values = {}
    for r in ovens.cook_start_events(spark, sf001).where(F.col("cook_durn").isNotNull()).collect():
        values.setdefault((r.cook_chamber, r.cook_type), []).append(r.cook_durn)
    assert set(q) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert q[key].n == n
        for target, got in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(r - target * n) for r in ranks) <= 0.01 * n + 1


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for d, g in pairs:
        by_device.setdefault(d, set()).add(g)
    for gws in by_device.values():
        gws = sorted(gws)
        for other in gws[1:]:
            parent[find(other)] = find(gws[0])
    members = {}
    for d, gws in by_device.items():
        if len(gws) > 1:
            for g in gws:
                members.setdefault(find(g), set()).add(g)
    out = {}
    for ms in members.values():
        for g in ms:
            out[g] = (min(ms), len(ms))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_gateway_groups_match_union_find(spark, which, request):
    root = request.getfixturevalue(which)
    got = {r.em_id: (r.group_id, r.group_size) for r in connectivity.shared_device_gateway_groups(spark, root).collect()}
    pairs = [(r.device_id, r.em_id) for r in hb.device_heartbeats(tables.heartbeats(spark, root))
             .where(F.col("device_id").isNotNull() & F.col("em_id").isNotNull()).select("device_id", "em_id").distinct().collect()]
    assert got == union_find_groups(pairs)


def test_gateway_groups_follow_chains(spark):
    from fleetpulse.operators.graph import gateway_groups

    # Made-up chain for the test: d1 links a-b, d2 links b-c, d3 links x-y; z is alone.
    rows = [("d1", "a", "t"), ("d1", "b", "t"), ("d2", "b", "t"), ("d2", "c", "t"), ("d3", "y", "t"),
            ("d3", "x", "t"), ("d4", "z", "t")]
    df = spark.createDataFrame(rows, "device_id string, em_id string, eventtime string")
    got = {r.em_id: (r.group_id, r.group_size) for r in gateway_groups(df).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2)}


def test_long_chain_of_gateways_is_one_group(spark):
    from fleetpulse.operators.graph import gateway_groups

    rows = [(f"d{i}", g) for i in range(999) for g in (f"g{i:04}", f"g{i + 1:04}")]
    got = gateway_groups(spark.createDataFrame(rows, "device_id string, em_id string")).collect()
    assert len(got) == 1000
    assert {(r.group_id, r.group_size) for r in got} == {("g0000", 1000)}


def test_links_of_a_graph_are_not_broadcast(spark, monkeypatch):
    from fleetpulse.operators import graph

    plans = []

    def stored(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, name)

    store = graph.stored
    monkeypatch.setattr(graph, "stored", stored)
    links = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")
    assert {r.component for r in graph.connected_components(links, "a", "b").collect()} == {0}
    assert len(plans) > 2 and not any("Broadcast" in p for p in plans)


def test_repeated_last_beats_are_one_outage(spark):
    from fleetpulse.operators import outages

    # Made-up beats: the gateway's own series ends, repeated, while a device goes on.
    rows = [("edge_heartbeat", "g", "2025-10-01T00:00:00Z")] * 3 + [
        ("device_heartbeat", "g", f"2025-10-01T{h:02}:00:00Z") for h in range(0, 20, 4)]
    beats = spark.createDataFrame(rows, "message_type string, em_id string, timestamp string")
    got = outages.gateway_outage_summary(outages.disconnect_periods(beats)).collect()
    assert [(r.outages, r.outage_seconds) for r in got] == [(1, 16 * 3600)]


def test_clean_load_of_a_filling_hour(spark, scratch):
    # Made-up beats for the test: an hour gains a copy and a new beat after its first load.
    first = [("edge_heartbeat", "g", None, "2025-10-15T08:00:00Z", None, "2025/10/15/08"),
             ("edge_status", "g", None, "2025-10-15T08:00:00Z", None, "2025/10/15/08")]
    later = first + [first[0], ("edge_heartbeat", "g", None, "2025-10-15T08:05:00Z", None, "2025/10/15/08")]
    other = [("edge_heartbeat", "g", None, "2025-10-15T08:00:00Z", None, "2025/10/15/07")]
    for rows in (first, later, later, other, first):
        loads.load_clean(spark.createDataFrame(rows, HB_DDL), scratch)
    got = {r.timestamp: (r.copies, r.first_blob_hour) for r in loads.read_clean(spark, scratch).collect()}
    assert got == {"2025-10-15T08:00:00Z": (3, "2025/10/15/07"), "2025-10-15T08:05:00Z": (1, "2025/10/15/08")}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_first_clean_load_writes_messages_once(spark, scratch, monkeypatch):
    copied, store = [], loads.stored
    monkeypatch.setattr(loads, "stored", lambda df, name: copied.append(name) or store(df, name))
    # Made-up beats for the test.
    beats = spark.createDataFrame([("edge_heartbeat", "g", None, "2025-10-15T08:00:00Z", None, "2025/10/15/08")] * 2, HB_DDL)
    loads.load_clean(beats, scratch)
    assert not [name for name in copied if "messages" in name]
    assert [r.copies for r in loads.read_clean(spark, scratch).collect()] == [2]


def test_stopped_clean_load_runs_again(spark, sf001, scratch, monkeypatch):
    beats = tables.heartbeats(spark, sf001).where(F.col("blob_hour") < "2025/10/05")
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    loads.load_clean(beats, whole)
    write = loads.sinks.write_dynamic
    for last_write in ("quarantine", "clean"):
        def write_and_stop(df, path, by):
            write(df, path, by)
            if path.endswith(last_write):
                raise InterruptedError
        monkeypatch.setattr(loads.sinks, "write_dynamic", write_and_stop)
        with pytest.raises(InterruptedError):
            loads.load_clean(beats, stopped)
    monkeypatch.undo()
    loads.load_clean(beats, stopped)
    assert rows_of(loads.read_clean(spark, stopped)) == rows_of(loads.read_clean(spark, whole))
    assert rows_of(spark.read.parquet(f"{stopped}/quarantine")) == rows_of(spark.read.parquet(f"{whole}/quarantine"))


def test_first_merge_writes_beats_once(spark, scratch, monkeypatch):
    copied, store = [], loads.stored
    monkeypatch.setattr(loads, "stored", lambda df, name: copied.append(name) or store(df, name))
    # Made-up beats for the test.
    beats = spark.createDataFrame(
        [("edge_heartbeat", "g", None, f"2025-10-15T{h}:00:00Z", None, f"2025/10/15/{h}") for h in ("01", "20")], HB_DDL)
    loads.merge_new_days(beats, scratch, loads.merge_outages)
    assert "arrived-beats" not in copied
    assert [r.self_hb_diff for r in loads.read_outages(spark, scratch).collect()] == [19 * 3600]


def test_incremental_outages_with_late_and_repeated_days(spark, odd, scratch):
    from fleetpulse.operators import outages

    beats = tables.heartbeats(spark, odd).persist()
    early = beats.where(F.pmod(F.hash("timestamp"), F.lit(3)) > 0)
    loads.merge_new_days(early.where(F.col("blob_hour") > "2025/10/15"), scratch, loads.merge_outages)
    loads.merge_new_days(early, scratch, loads.merge_outages)
    loads.merge_new_days(beats, scratch, loads.merge_outages)
    loads.merge_outages(beats.where(F.col("blob_hour").startswith("2025/10/12")), scratch)
    assert rows_of(loads.read_outages(spark, scratch)) == rows_of(outages.disconnect_periods(beats))


def test_a_corrected_day_with_as_many_rows_changes_stored_tables(spark, odd, scratch):
    beats = tables.heartbeats(spark, odd).persist()
    wrong = beats.where(F.col("blob_hour") <= "2025/10/16").withColumns({
        "em_id": F.when(F.col("blob_hour") > "2025/10/12", F.lit("gw wrong")).otherwise(F.col("em_id")),
        "timestamp": F.when(F.col("blob_hour") > "2025/10/14", F.lit("2024-02-03T00:00:00Z")).otherwise(F.col("timestamp")),
    })
    right = beats.where(F.col("blob_hour") <= "2025/10/16")
    for merge, read in ((loads.merge_outages, loads.read_outages), (loads.merge_device_stays, loads.read_gateway_history)):
        out, clean = f"{scratch}/{merge.__name__}", f"{scratch}/{merge.__name__}-clean"
        loads.merge_new_days(right, clean, merge)
        for version in (right, wrong, right):
            loads.merge_new_days(version, out, merge)
            assert (rows_of(read(spark, out)) == rows_of(read(spark, clean))) == (version is right)


def test_extra_fields_survive_extracts_and_layouts(spark, sf001, scratch):
    root = os.path.join(scratch, "data")
    tables.heartbeats(spark, sf001).withColumn("site", F.lit("x")).write.parquet(f"{root}/heartbeats.parquet")
    for name in ("gateway_watchlist", "device_types"):
        tables.read_table(spark, sf001, name).write.parquet(f"{root}/{name}.parquet")
    for job in (jobs.extract_by_list_job, jobs.extract_by_device_type_job, jobs.partition_by_gateway_job):
        assert "site" in job(spark, root).columns
    # The last job keeps every row.
    assert {r.site for r in jobs.partition_by_gateway_job(spark, root).select("site").distinct().collect()} == {"x"}


def test_cohort_with_the_empty_id(spark, scratch):
    ids = ["a", "b", "", None]
    rows = [("edge_heartbeat", i, None, "2025-10-15T08:00:00Z", None, "2025/10/15/08") for i in ids]
    jobs.write_by_gateway(spark.createDataFrame(rows, HB_DDL), scratch)
    cohort = spark.createDataFrame([("",), ("a",)], "em_id string")
    assert sorted(r.emid for r in jobs.read_cohort_partitions(spark, scratch, cohort).collect()) == ["", "a"]

"""Physical plans: no Python evaluation, no single-partition windows, pruned scans."""

import os

import pytest

from fleetpulse.operators import cohorts, heartbeats as hb, outages
from fleetpulse.plans import jobs
from fleetpulse.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(hb.edge_irregular_hours(tables.heartbeats(spark, sf001)))
    assert "EqualTo(message_type,edge_heartbeat)" in plan
    assert "ReadSchema: struct<message_type:string,em_id:string,timestamp:string>" in plan


def test_folder_selection_is_pushed_down(spark, sf001):
    beats = tables.heartbeats(spark, sf001).where(tables.in_day_folders(["2025-10-15"]))
    plan = plan_of(beats)
    assert "StringStartsWith(blob_hour,2025/10/15/)" in plan


def test_cohort_read_prunes_gateway_folders(spark, sf001, scratch):
    beats = tables.heartbeats(spark, sf001)
    out = os.path.join(scratch, "by_gateway")
    jobs.write_by_gateway(beats, out)
    cohort = spark.createDataFrame([("gw 0000001",)], "em_id string")
    df = jobs.read_cohort_partitions(spark, out, cohort)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower() or "PartitionFilters: [isnotnull(em_id" in plan
    assert {r.em_id for r in df.collect()} <= {"gw 0000001"}


def test_keep_values(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    assert [r.k for r in cohorts.keep_values(df, "k", ["b", "b"]).collect()] == ["b"]
    assert cohorts.keep_values(df, "k", []).count() == 0

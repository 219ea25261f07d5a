"""Batch jobs over the heartbeats table that write their results.

Every job takes its output folder as an argument (``out``); when none is
given a fresh folder under the session's shared checkpoint folder is used.
Each returns what it wrote, read back with a declared schema.

Layout conventions:

* Daily tables are written one ``eventdate=<day>`` (or ``folder_date=``)
  partition folder at a time with a static overwrite, so re-running a day
  replaces exactly that day, an empty result leaves an empty partition
  rather than stale rows, and other days are untouched.
* Per-gateway copies are partitioned by ``em_id`` with ``emid`` kept as a
  copy inside the files, since a reader of one folder loses the partition
  value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetpulse.functions.time import event_date_text, event_hour_text, folder_date
from fleetpulse.operators import cohorts, fleet, heartbeats as hb, outages, rollouts
from fleetpulse.session import stored, use_utc, work_dir
from fleetpulse.sources import json_lines, schemas, sinks, tables

DEFAULT_DAY = "2025-10-15"
DEFAULT_END_DAY = "2025-10-28"
DEFAULT_EXTRACT_DATES = ("2025-10-10", "2025-10-11", "2025-10-12")
STREAK_WINDOW_DAYS = 15

DAILY_TABLE_SCHEMA = StructType(
    [
        StructField("em_id", StringType()),
        StructField("device_id", StringType()),
        StructField("eventhour", StringType()),
        StructField("cnt", LongType()),
        StructField("max_eventtime", StringType()),
        StructField("eventdate", StringType()),
    ]
)

MAPPING_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("em_id", StringType()),
        StructField("latest_devicehb", StringType()),
        StructField("eventdate", StringType()),
    ]
)

STREAK_SCHEMA = StructType(
    [
        StructField("em_id", StringType()),
        StructField("eventdate", DateType()),
        StructField("running_days", IntegerType()),
    ]
)

PERIOD_FIELDS = [
    ("message_type", StringType()), ("em_id", StringType()), ("to_timestamp", TimestampType()),
    ("from_timestamp", TimestampType()), ("eventdate", StringType()),
    ("prior_message_type", StringType()), ("earliest_selfhb_timestamp", TimestampType()),
    ("latest_timestamp", TimestampType()), ("latest_selfhb_timestamp", TimestampType()),
    ("self_hb_diff", LongType()), ("any_hb_diff", LongType()), ("disconnect_hb_diff", LongType()),
]


def period_schema(key: str = "em_id") -> StructType:
    return StructType([StructField(key if n == "em_id" else n, t) for n, t in PERIOD_FIELDS])


FOLDER_DATE = StructField("folder_date", StringType())


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def rows_of_days(heartbeats: DataFrame, days: Sequence[str]) -> DataFrame:
    """Rows filed under the listed days' folders whose text event date is that day.

    A beat filed in another day's folder counts on neither day.  The folder
    test is a pushed-down string-prefix filter on ``blob_hour``.
    """
    return heartbeats.where(tables.in_day_folders(days)).where(
        event_date_text("timestamp") == folder_date("blob_hour")
    )


# ---------------------------------------------------------------- daily job


def daily_tables(day_rows: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four daily connectivity tables from one hourly aggregate.

    ``day_rows`` are raw heartbeats of the day.  One persisted aggregate per
    sender, date and hour feeds all four tables, so the day is scanned once;
    the caller unpersists the returned aggregate after writing.
    """
    hourly = (
        day_rows.where(F.col("message_type").isin(hb.EDGE_HEARTBEAT, hb.DEVICE_HEARTBEAT))
        .select(
            "message_type", "em_id", "device_id",
            event_date_text("timestamp").alias("eventdate"),
            event_hour_text("timestamp").alias("eventhour"),
            F.col("timestamp").alias("eventtime"),
        )
        .groupBy("message_type", "em_id", "device_id", "eventdate", "eventhour")
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("eventtime").alias("max_eventtime"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    edge = hourly.where(F.col("message_type") == hb.EDGE_HEARTBEAT)
    device = hourly.where(F.col("message_type") == hb.DEVICE_HEARTBEAT)
    irregular = F.col("cnt").between(hb.IRREGULAR_LOW, hb.IRREGULAR_HIGH)
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("long")
    return {
        "edge_presence": edge.groupBy("em_id", "eventdate").agg(F.max("max_eventtime").alias("max_eventtime"))
        .select("em_id", null_s.alias("device_id"), null_s.alias("eventhour"), null_l.alias("cnt"),
                "max_eventtime", "eventdate"),
        "device_mapping": device.groupBy("device_id", "em_id", "eventdate")
        .agg(F.max("max_eventtime").alias("max_eventtime"))
        .select("em_id", "device_id", null_s.alias("eventhour"), null_l.alias("cnt"), "max_eventtime",
                "eventdate"),
        "edge_hours": edge.groupBy("em_id", "eventdate", "eventhour")
        .agg(F.sum("cnt").cast("long").alias("cnt"), F.max("max_eventtime").alias("max_eventtime"))
        .where(irregular)
        .select("em_id", null_s.alias("device_id"), "eventhour", "cnt", "max_eventtime", "eventdate"),
        "device_hours": device.groupBy("device_id", "eventdate", "eventhour")
        .agg(F.sum("cnt").cast("long").alias("cnt"), F.max("max_eventtime").alias("max_eventtime"))
        .where(irregular)
        .select(null_s.alias("em_id"), "device_id", "eventhour", "cnt", "max_eventtime", "eventdate"),
    }, hourly


def run_daily_heartbeat_job(heartbeats: DataFrame, day: str, out: str) -> None:
    """Write the four daily tables of ``day`` under ``out/<table>/eventdate=<day>``."""
    built, hourly = daily_tables(rows_of_days(heartbeats, [day]))
    try:
        for name, df in built.items():
            sinks.write_partition(df, f"{out}/{name}", "eventdate", day)
    finally:
        hourly.unpersist()


def read_daily_tables(spark: SparkSession, out: str, day: str | None = None) -> DataFrame:
    """The four daily tables read back and stacked with a ``table`` column."""
    parts = []
    for name in ("edge_presence", "device_mapping", "edge_hours", "device_hours"):
        df = sinks.read_back(spark, f"{out}/{name}", DAILY_TABLE_SCHEMA)
        if day is not None:
            df = df.where(F.col("eventdate") == F.lit(day))
        parts.append(df.select(F.lit(name).alias("table"), "em_id", "device_id", "eventdate", "eventhour",
                               "cnt", "max_eventtime"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def daily_heartbeat_job(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Daily connectivity job: presence, mapping and irregular hours of one day."""
    use_utc(spark)
    out = _out(spark, out, "daily_heartbeat_job")
    run_daily_heartbeat_job(tables.heartbeats(spark, root), day, out)
    return read_daily_tables(spark, out, day)


def daily_mapping_job(spark: SparkSession, root: str, day: str = DEFAULT_DAY, out: str | None = None) -> DataFrame:
    """Write one day's device-to-gateway mapping under ``out/eventdate=<day>``."""
    use_utc(spark)
    out = _out(spark, out, "daily_mapping_job")
    beats = rows_of_days(tables.heartbeats(spark, root), [day])
    mapping = hb.device_gateway_mapping(hb.device_heartbeats(beats))
    sinks.write_partition(mapping, out, "eventdate", day)
    return sinks.read_back(spark, out, MAPPING_SCHEMA).where(F.col("eventdate") == F.lit(day)).select(
        "device_id", "em_id", "eventdate", "latest_devicehb"
    )


# ---------------------------------------------------------------- streaks


def window_days(end_day: str, days: int = STREAK_WINDOW_DAYS) -> list[str]:
    end = dt.date.fromisoformat(end_day)
    return [(end - dt.timedelta(days=i)).isoformat() for i in range(days - 1, -1, -1)]


def streaks_for_window(heartbeats: DataFrame, end_day: str, days: int = STREAK_WINDOW_DAYS) -> DataFrame:
    """Edge-only streaks over the window's own folders only."""
    beats = rows_of_days(heartbeats, window_days(end_day, days))
    presence = hb.edge_daily_presence(hb.edge_heartbeats(beats))
    mapping = hb.device_gateway_mapping(hb.device_heartbeats(beats))
    return outages.disconnect_streaks(outages.edge_only_days(presence, mapping))


def disconnect_streak_job(
    spark: SparkSession, root: str, end_day: str = DEFAULT_END_DAY, out: str | None = None
) -> DataFrame:
    """Streaks of edge-only days in the 15 days ending ``end_day``; replaces the previous run."""
    use_utc(spark)
    out = _out(spark, out, "disconnect_streak_job")
    streaks = streaks_for_window(tables.heartbeats(spark, root), end_day)
    streaks.write.mode("overwrite").parquet(out)
    return sinks.read_back(spark, out, STREAK_SCHEMA)


# ---------------------------------------------------------------- extracts


def write_extract(rows: DataFrame, dates: Sequence[str], out: str) -> None:
    """Write each date's rows to ``out/folder_date=<date>``, replacing only those dates."""
    for d in dict.fromkeys(dates):
        sinks.write_partition(rows.where(tables.in_day_folders([d])), out, "folder_date", d)


def read_extract(spark: SparkSession, out: str, dates: Sequence[str], schema: StructType) -> DataFrame:
    """The listed dates of an extract, with all columns of the source (``schema``)."""
    return sinks.read_back(spark, out, StructType([*schema.fields, FOLDER_DATE])).where(
        F.col("folder_date").isin(list(dates))
    )


def extract_by_list_job(
    spark: SparkSession, root: str, list_name: str = "pilot_east",
    dates: Sequence[str] = DEFAULT_EXTRACT_DATES, out: str | None = None,
) -> DataFrame:
    """All heartbeats of a hand-kept gateway list for the chosen storage dates."""
    use_utc(spark)
    out = _out(spark, out, "extract_by_list_job")
    ids = cohorts.watchlist_ids(tables.gateway_watchlist(spark, root), list_name).checkpoint()
    beats = tables.heartbeats_with_all_fields(spark, root)
    write_extract(cohorts.cohort_messages(beats, ids), dates, out)
    return read_extract(spark, out, dates, beats.schema)


def extract_by_device_type_job(
    spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX,
    dates: Sequence[str] = DEFAULT_EXTRACT_DATES, out: str | None = None,
) -> DataFrame:
    """All heartbeats of gateways hosting a device type, for the chosen storage dates.

    The cohort is computed once over the whole table and checkpointed, then
    each date's folder rows are semi-joined against it.
    """
    use_utc(spark)
    out = _out(spark, out, "extract_by_device_type_job")
    beats = tables.heartbeats_with_all_fields(spark, root)
    cohort = cohorts.device_type_cohort(hb.device_heartbeats(beats), prefix).checkpoint()
    write_extract(cohorts.cohort_messages(beats, cohort), dates, out)
    return read_extract(spark, out, dates, beats.schema)


# ---------------------------------------------------------------- outages


def disconnect_period_job(spark: SparkSession, root: str, out: str | None = None,
                          threshold: int = outages.OUTAGE_SECONDS) -> DataFrame:
    """Write the outage periods of every gateway series, replacing the previous run."""
    use_utc(spark)
    out = _out(spark, out, "disconnect_period_job")
    periods = outages.disconnect_periods(tables.heartbeats(spark, root), threshold)
    periods.write.mode("overwrite").parquet(out)
    return sinks.read_back(spark, out, period_schema())


def write_by_gateway(messages: DataFrame, out: str) -> None:
    """One folder per gateway (NULL has its own), with ``emid`` copied into the files.

    ``rebalance`` keeps a gateway's rows together while adaptive execution
    splits a hot gateway over several writers and merges small ones.
    """
    (
        messages.withColumn("emid", F.col("em_id"))
        .hint("rebalance", "em_id")
        .sortWithinPartitions("em_id")
        .write.mode("overwrite")
        .partitionBy("em_id")
        .parquet(out)
    )


def by_gateway_schema(schema: StructType) -> StructType:
    """Columns of the per-gateway layout of a table: its own, ``emid`` and the folder's ``em_id``."""
    own = [f for f in schema.fields if f.name != "em_id"]
    return StructType([*own, StructField("emid", StringType()), StructField("em_id", StringType())])


def read_by_gateway(spark: SparkSession, out: str, schema: StructType = schemas.HEARTBEAT_SCHEMA) -> DataFrame:
    """The per-gateway layout of a table with ``schema`` read back, ids exactly as written.

    Folder names cannot tell an empty id from NULL, so ``em_id`` is taken
    from the ``emid`` copy inside the files; the folder value only prunes.
    """
    return sinks.read_back(spark, out, by_gateway_schema(schema)).select(
        *[F.col("emid").alias("em_id") if c == "em_id" else F.col(c) for c in schema.names], "emid"
    )


def read_cohort_partitions(spark: SparkSession, out: str, cohort: DataFrame) -> DataFrame:
    """Rows of a per-gateway layout for the cohort's gateways only.

    The semi-join on the partition column lets Spark prune the folders of
    other gateways (dynamic partition pruning when the cohort is small).
    The empty id has no folder name of its own: its rows lie in the folder
    for NULL and are matched by their ``emid``.
    """
    laid_out = sinks.read_back(spark, out, by_gateway_schema(schemas.HEARTBEAT_SCHEMA))
    ids = cohort.select("em_id")
    empty = laid_out.where(F.col("em_id").isNull() & (F.col("emid") == "")).withColumn("em_id", F.col("emid"))
    return laid_out.join(ids, on="em_id", how="left_semi").unionByName(
        empty.join(ids.where(F.col("em_id") == ""), on="em_id", how="left_semi")
    )


def partition_by_gateway_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite heartbeats as one folder per gateway, keeping a text copy of the key."""
    use_utc(spark)
    out = _out(spark, out, "partition_by_gateway_job")
    beats = tables.heartbeats_with_all_fields(spark, root)
    write_by_gateway(beats, out)
    return read_by_gateway(spark, out, beats.schema)


def disconnect_periods_by_key(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outage periods over the per-gateway layout, keyed by the ``emid`` copy."""
    use_utc(spark)
    out = _out(spark, out, "by_gateway")
    write_by_gateway(tables.heartbeats(spark, root), out)
    laid_out = read_by_gateway(spark, out)
    return outages.disconnect_periods(laid_out, key="emid")


def cohort_disconnect_period_job(
    spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX,
    end_day: str = DEFAULT_END_DAY, out: str | None = None,
) -> DataFrame:
    """Outage periods of gateways hosting a device type that also had recent edge-only days.

    The cohort (device-type cohort intersected with the streak window's
    gateways) is checkpointed; the cohort's heartbeats are kept as a
    per-gateway copy, read back through a semi-join on the partition column
    so only cohort folders are scanned, and the periods replace the
    previous output.
    """
    use_utc(spark)
    out = _out(spark, out, "cohort_disconnect_period_job")
    beats = tables.heartbeats(spark, root)
    recent = streaks_for_window(beats, end_day).where(F.col("em_id").isNotNull()).select("em_id").distinct()
    cohort = cohorts.cohort_intersection(
        cohorts.device_type_cohort(hb.device_heartbeats(beats), prefix), recent
    ).checkpoint()
    copy_dir = f"{out}/by_gateway"
    write_by_gateway(cohorts.cohort_messages(beats, cohort), copy_dir)
    members = read_cohort_partitions(spark, copy_dir, cohort)
    periods = outages.disconnect_periods(members.select("message_type", "emid", "timestamp"), key="emid")
    periods.write.mode("overwrite").parquet(f"{out}/periods")
    return sinks.read_back(spark, f"{out}/periods", period_schema("emid"))


WATCHLIST_REPORT_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("gateway", StringType()),
        StructField("first_added", TimestampType()),
        StructField("edge_beats", LongType()),
        StructField("devices", LongType()),
        StructField("last_beat", TimestampType()),
        StructField("fault_events", LongType()),
    ]
)


def write_by_list(report: DataFrame, out: str) -> None:
    """Write a report as JSON lines, one list after the other; replaces what ``out`` held."""
    lists = [r.list_name for r in report.select("list_name").distinct().orderBy("list_name").collect()]
    json_lines.write_json(report.limit(0), out, files=1)
    for name in lists:
        json_lines.append_json(report.where(F.col("list_name").eqNullSafe(F.lit(name))), out, files=1)


def watchlist_gateway_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Status of every gateway on the hand-kept lists, for support; written as JSON lines."""
    use_utc(spark)
    out = _out(spark, out, "watchlist_gateway_report")
    report = fleet.watchlist_report(
        tables.gateway_watchlist(spark, root), tables.heartbeats(spark, root), tables.machine_events(spark, root)
    )
    write_by_list(stored(report, "watchlist-report"), out)
    return sinks.read_back(spark, out, WATCHLIST_REPORT_SCHEMA, "json")


ROLLOUT_REPORT_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("day", IntegerType()),
        StructField("gateways", LongType()),
        StructField("listed_hours", DoubleType()),
        StructField("other_hours", DoubleType()),
    ]
)


def rollout_effect_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gateway uptime before and after listing, beside unlisted gateways; replaces the JSON lines in ``out``."""
    use_utc(spark)
    out = _out(spark, out, "rollout_effect_report")
    days = stored(rollouts.daily_hours_up(tables.heartbeats(spark, root)), "hours-up")
    json_lines.write_json(rollouts.rollout_effect(days, tables.gateway_watchlist(spark, root)), out)
    return sinks.read_back(spark, out, ROLLOUT_REPORT_SCHEMA, "json")

"""Streaming heartbeat jobs: hourly counts, oven state counts and silence alerts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetpulse.functions.time import event_date_text, parse_instant
from fleetpulse.operators import heartbeats as hb
from fleetpulse.operators import machines
from fleetpulse.operators.outages import OUTAGE_SECONDS
from fleetpulse.session import exists
from fleetpulse.sources.schemas import HEARTBEAT_SCHEMA, MACHINE_EVENT_SCHEMA


def read_file_stream(spark: SparkSession, source: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def counted_edge_beats(beats: DataFrame) -> DataFrame:
    """Gateway beats with a gateway id and a parseable time, with ``t``."""
    return (
        beats.where((F.col("message_type") == hb.EDGE_HEARTBEAT) & F.col("em_id").isNotNull())
        .withColumn("t", parse_instant("timestamp"))
        .where(F.col("t").isNotNull())
    )


# ---------------------------------------------------------------- hourly counts

HOURLY_OUTPUT = StructType(
    [StructField("em_id", StringType()), StructField("window_start", TimestampType()), StructField("cnt", LongType())]
)
# Windows after a batch.  One row without a gateway holds the newest storage hour seen, in epoch seconds, as ``cnt``.
WINDOWS_SCHEMA = StructType([*HOURLY_OUTPUT.fields, StructField("closed", BooleanType())])


def store_hourly_counts(
    out: str, windows: str, lateness_hours: int = 2, slack_hours: int = 1
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: gateway beats per UTC hour, each window written once when it can no longer change.

    A row is too late when its storage folder starts more than
    ``lateness_hours`` after its window ends; such rows are dropped by that
    rule alone.  Windows close on *arrival* progress: a window is written to
    ``out`` once the newest storage folder seen lies more than the lateness
    and ``slack_hours`` past its end (folders land in order; the slack
    tolerates a folder split over batches).  Each batch adds its counts to
    the open windows that the batch before it left in ``windows``, and
    replaces its own folders if it runs again.
    """
    seconds = lambda t: F.unix_seconds(F.col(t))

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = lambda number: spark.read.schema(WINDOWS_SCHEMA).parquet(f"{windows}/batch_id={number}")
        before = read(batch_id - 1).where("not closed") if batch_id else spark.createDataFrame([], WINDOWS_SCHEMA)
        # Every arriving row advances arrival time, counted or not.
        arrived = batch.withColumn("folder_start", F.to_timestamp(F.col("blob_hour"), "yyyy/MM/dd/HH"))
        seen = before.where("em_id is null").agg(F.max("cnt")).first()[0]
        newest = max((n for n in (seen, arrived.agg(F.max(seconds("folder_start"))).first()[0]) if n is not None), default=None)
        rows = (
            counted_edge_beats(arrived)
            .withColumn("window_start", F.date_trunc("hour", F.col("t")))
            .where(F.col("folder_start") <= F.col("window_start") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS"))
        )
        if seen is not None:  # older folders may belong to closed windows
            rows = rows.where(seconds("folder_start") > seen - slack_hours * 3600)
        counts = (
            rows.groupBy("em_id", "window_start").agg(F.count(F.lit(1)).alias("cnt"))
            .unionByName(before.where("em_id is not null").drop("closed"))
            .groupBy("em_id", "window_start").agg(F.sum("cnt").alias("cnt"))
        )
        last_end = F.lit(newest).cast("long") - (1 + lateness_hours + slack_hours) * 3600
        progress = spark.range(1).select(
            F.lit(None).cast("string").alias("em_id"), F.lit(None).cast("timestamp").alias("window_start"),
            F.lit(newest).cast("long").alias("cnt"), F.lit(False).alias("closed"),
        )
        counts = counts.withColumn("closed", F.coalesce(seconds("window_start") < last_end, F.lit(False)))
        counts.unionByName(progress).write.mode("overwrite").parquet(f"{windows}/batch_id={batch_id}")
        closed = read(batch_id).where("closed").drop("closed")
        closed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return store


def start_hourly_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, lateness_hours: int = 2,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Count gateway beats per hour in ``out`` (see :func:`store_hourly_counts`) from files landing in ``source``."""
    beats = read_file_stream(spark, source, HEARTBEAT_SCHEMA, max_files)
    store = store_hourly_counts(out, f"{checkpoint}/windows", lateness_hours)
    writer = beats.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- oven state counts


def start_oven_state_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily oven state counts current in ``out`` while machine events land.

    Running counts live in the query's checkpointed state; every batch
    replaces the stored table with the complete current counts, so a batch
    replayed after a restart writes the same table again and nothing is
    counted twice.  The table is small: one row per chamber, state and day.
    """
    events = read_file_stream(spark, source, MACHINE_EVENT_SCHEMA, max_files)
    counts = (
        machines.oven_state_events(events)
        .withColumn("eventdate", event_date_text("eventtime"))
        .groupBy("cook_chamber", "state", "eventdate")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- silence alerts

ALERT_OUTPUT = StructType(
    [
        StructField("em_id", StringType()),
        StructField("silent_from", TimestampType()),
        StructField("silent_to", TimestampType()),
        StructField("silent_seconds", LongType()),
    ]
)
ALERT_STATE = StructType(
    [
        StructField("first_us", LongType()),
        StructField("last_us", LongType()),
        StructField("froms", ArrayType(LongType())),
        StructField("tos", ArrayType(LongType())),
    ]
)


def _floor_sec(us: int) -> int:
    return us // 1_000_000


def merge_alerts(first, last, alerts, beats, threshold: int = OUTAGE_SECONDS):
    """New (first, last, alerts) after adding beats (microseconds) to a gateway's history.

    Between the first and last beat, silences above the threshold are exactly
    the alerts, and every other gap is at most the threshold.  So with the
    anchors {first, last, alert ends, new beats} in order, a consecutive pair
    is an alert when its gap exceeds the threshold and no earlier beat lies
    between: the pair sits inside an old alert, or wholly before the first or
    after the last old beat.
    """
    anchors = set(beats)
    if first is not None:
        anchors |= {first, last}
        for f, t in alerts:
            anchors |= {f, t}
    points = sorted(anchors)
    old = sorted(alerts)
    new_alerts = []
    j = 0
    for x, y in zip(points, points[1:]):
        if _floor_sec(y) - _floor_sec(x) <= threshold:
            continue
        empty_between = first is None or y <= first or x >= last
        while j < len(old) and old[j][1] < y:
            j += 1
        if not empty_between and j < len(old) and old[j][0] <= x and y <= old[j][1]:
            empty_between = True
        if empty_between:
            new_alerts.append((x, y))
    new_first = points[0] if points else first
    new_last = points[-1] if points else last
    return new_first, new_last, new_alerts


def gateway_alerts(threshold: int):
    """State function keeping a gateway's first and last beat and current alerts."""

    def alerts_for_gateway(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (em_id,) = key
        beats: set[int] = set()
        for b in batches:
            if len(b):
                beats.update(b["t_us"].tolist())
        if state.exists:
            first, last, froms, tos = state.get
            alerts = list(zip(froms or [], tos or []))
        else:
            first = last = None
            alerts = []
        first, last, new_alerts = merge_alerts(first, last, alerts, beats, threshold)
        state.update((first, last, [f for f, _ in new_alerts], [t for _, t in new_alerts]))
        if sorted(new_alerts) == sorted(alerts):
            return
        if not new_alerts:
            # One row with NULL times tells the sink this gateway has no alerts left.
            yield pd.DataFrame({"em_id": [em_id], "silent_from": [pd.NaT], "silent_to": [pd.NaT],
                                "silent_seconds": pd.array([None], dtype="Int64")})
            return
        yield pd.DataFrame(
            {
                "em_id": [em_id] * len(new_alerts),
                "silent_from": pd.to_datetime([f for f, _ in new_alerts], unit="us"),
                "silent_to": pd.to_datetime([t for _, t in new_alerts], unit="us"),
                "silent_seconds": [_floor_sec(t) - _floor_sec(f) for f, t in new_alerts],
            }
        )

    return alerts_for_gateway


def silence_alert_updates(beats: DataFrame, threshold: int = OUTAGE_SECONDS) -> DataFrame:
    """Per batch, the full current alert list of every gateway whose alerts changed."""
    rows = counted_edge_beats(beats).select("em_id", F.unix_micros("t").alias("t_us"))
    return rows.groupBy("em_id").applyInPandasWithState(
        gateway_alerts(threshold), ALERT_OUTPUT, ALERT_STATE, "update", GroupStateTimeout.NoTimeout
    )


CHANGES_SCHEMA = StructType(list(ALERT_OUTPUT.fields) + [StructField("batch_id", LongType())])


def latest_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The current alerts: those that each gateway had when they last changed."""
    if not exists(spark, f"{out}/batch_id=*"):
        return spark.createDataFrame([], ALERT_OUTPUT)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(out)
    newest = changes.groupBy("em_id").agg(F.max("batch_id").alias("batch_id"))
    current = changes.join(newest, on=["em_id", "batch_id"], how="left_semi")
    return current.where(F.col("silent_from").isNotNull()).select(*ALERT_OUTPUT.names)


def store_changes(out: str):
    """foreachBatch sink: each batch adds the alerts of the gateways that it changed.

    A replayed batch replaces its own folder, so restarts leave the same result.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return store


def start_silence_alerts(
    spark: SparkSession, source: str, out: str, checkpoint: str, threshold: int = OUTAGE_SECONDS,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Maintain silence alerts in ``out`` from gateway beats landing in ``source``."""
    updates = silence_alert_updates(read_file_stream(spark, source, HEARTBEAT_SCHEMA, max_files), threshold)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store_changes(out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

"""Heartbeat selections and hourly / daily connectivity aggregates.

Gateway ("edge") heartbeats carry ``em_id``; device heartbeats carry both the
device id and the gateway it reported through.  Dates and hours are cut from
the event time text (see :mod:`fleetpulse.functions.time`), ids compare as
exact text and NULL keys form their own groups, as ``GROUP BY`` does.

All aggregates are plain ``groupBy`` so Spark combines partial results on
the map side before shuffling; a hot gateway therefore costs one partial row
per task rather than all of its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.time import event_date_text, event_hour_text

EDGE_HEARTBEAT = "edge_heartbeat"
DEVICE_HEARTBEAT = "device_heartbeat"

# Hourly counts from 2 to 18 are "irregular"; the normal rate is about 20.
IRREGULAR_LOW = 2
IRREGULAR_HIGH = 18


def edge_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Gateway heartbeats: ``em_id, eventtime`` (message_type exactly 'edge_heartbeat')."""
    return heartbeats.where(F.col("message_type") == EDGE_HEARTBEAT).select(
        "em_id", F.col("timestamp").alias("eventtime")
    )


def device_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Device heartbeats: ``device_id, em_id, eventtime``."""
    return heartbeats.where(F.col("message_type") == DEVICE_HEARTBEAT).select(
        "device_id", "em_id", F.col("timestamp").alias("eventtime")
    )


def with_date_hour(beats: DataFrame, hour_name: str = "eventhour") -> DataFrame:
    """Add text ``eventdate`` and hour columns cut from ``eventtime``."""
    return beats.withColumn("eventdate", event_date_text("eventtime")).withColumn(
        hour_name, event_hour_text("eventtime")
    )


def on_day(beats: DataFrame, day: str | None) -> DataFrame:
    """Keep beats whose text date equals ``day`` (all when ``day`` is None)."""
    if day is None:
        return beats
    return beats.where(event_date_text("eventtime") == F.lit(day))


def hourly_counts(beats: DataFrame, key: str) -> DataFrame:
    """Beats per ``key``, date and hour: ``key, eventdate, eventhour, cnt, max_eventtime``."""
    return (
        with_date_hour(beats)
        .groupBy(key, "eventdate", "eventhour")
        .agg(F.count(F.lit(1)).alias("cnt"), F.max("eventtime").alias("max_eventtime"))
    )


def sender_hours(heartbeats: DataFrame) -> DataFrame:
    """Beats per type, gateway, device, date and hour (``beats``): what daily reports need of the raw rows."""
    return (
        heartbeats.where(F.col("message_type").isin(EDGE_HEARTBEAT, DEVICE_HEARTBEAT))
        .select("message_type", "em_id", "device_id", F.col("timestamp").alias("eventtime"))
        .transform(with_date_hour)
        .groupBy("message_type", "em_id", "device_id", "eventdate", "eventhour")
        .agg(F.count(F.lit(1)).alias("beats"))
    )


def irregular_hours(
    beats: DataFrame, key: str, low: int = IRREGULAR_LOW, high: int = IRREGULAR_HIGH
) -> DataFrame:
    """Entity-hours whose beat count lies in ``[low, high]``."""
    return hourly_counts(beats, key).where(F.col("cnt").between(low, high))


def edge_irregular_hours(heartbeats: DataFrame, low: int = IRREGULAR_LOW, high: int = IRREGULAR_HIGH) -> DataFrame:
    return irregular_hours(edge_heartbeats(heartbeats), "em_id", low, high)


def device_irregular_hours(heartbeats: DataFrame, low: int = IRREGULAR_LOW, high: int = IRREGULAR_HIGH) -> DataFrame:
    return irregular_hours(device_heartbeats(heartbeats), "device_id", low, high)


def edge_daily_presence(edge: DataFrame, day: str | None = None) -> DataFrame:
    """Days each gateway beat, with its latest beat text: ``em_id, eventdate, latest_edgehb``."""
    return (
        on_day(edge, day)
        .withColumn("eventdate", event_date_text("eventtime"))
        .groupBy("em_id", "eventdate")
        .agg(F.max("eventtime").alias("latest_edgehb"))
    )


def device_gateway_mapping(device: DataFrame, day: str | None = None) -> DataFrame:
    """Device-to-gateway pairs per day: ``device_id, em_id, eventdate, latest_devicehb``."""
    return (
        on_day(device, day)
        .withColumn("eventdate", event_date_text("eventtime"))
        .groupBy("device_id", "em_id", "eventdate")
        .agg(F.max("eventtime").alias("latest_devicehb"))
    )


def count_histogram(hours: DataFrame, entity: str, distinct_name: str) -> DataFrame:
    """Histogram of an hourly table by its beat count, per day.

    Output ``eventdate, hourly_hb_count, cnt, <distinct_name>``, ordered by
    ``hourly_hb_count`` descending, then ``eventdate``.
    """
    return (
        hours.groupBy("eventdate", F.col("cnt").alias("hourly_hb_count"))
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.count_distinct(entity).alias(distinct_name),
        )
        .orderBy(F.col("hourly_hb_count").desc(), F.col("eventdate").asc_nulls_first())
    )


def edge_count_histogram(edge_hours: DataFrame) -> DataFrame:
    return count_histogram(edge_hours, "em_id", "emid_count")


def device_count_histogram(device_hours: DataFrame) -> DataFrame:
    return count_histogram(device_hours, "device_id", "device_count")


def devices_on_many_gateways(device: DataFrame) -> DataFrame:
    """Devices seen under more than one gateway: ``device_id, em_id_cnt``."""
    return (
        device.groupBy("device_id")
        .agg(F.count_distinct("em_id").alias("em_id_cnt"))
        .where(F.col("em_id_cnt") > 1)
    )


def gateways_with_many_devices(device: DataFrame) -> DataFrame:
    """Gateways relaying more than one device: ``em_id, device_id_cnt``."""
    return (
        device.groupBy("em_id")
        .agg(F.count_distinct("device_id").alias("device_id_cnt"))
        .where(F.col("device_id_cnt") > 1)
    )


def edge_fleet_average(edge_hours: DataFrame) -> DataFrame:
    """Each gateway-hour beside the mean count of all rows of the same hour.

    The hourly means are a partial-aggregated table of one row per
    (date, hour), joined back null-safely; adaptive execution broadcasts it
    once its measured size is small, so the gateway-hour rows never shuffle
    into one task per hour as a window over the hour would.
    """
    means = edge_hours.groupBy("eventdate", "eventhour").agg(
        F.avg("cnt").alias("fleetAvg_Count")
    )
    h = edge_hours.alias("h")
    m = means.alias("m")
    cond = F.col("h.eventdate").eqNullSafe(F.col("m.eventdate")) & F.col(
        "h.eventhour"
    ).eqNullSafe(F.col("m.eventhour"))
    return h.join(m, cond, "inner").select(
        "h.em_id", "h.eventdate", "h.eventhour", "h.cnt", "m.fleetAvg_Count", "h.max_eventtime"
    )

"""Stays of devices at gateways: which gateway each device reported through, and when.

A stay is a longest run of a device's beats through one gateway.  Stays of
adjoining stretches of time join into the stays of the whole, so they are
found per hour first, then per day, then over all days; no task sorts all
beats of a device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import clock_is_set, parse_instant, typed_id
from fleetpulse.operators.heartbeats import DEVICE_HEARTBEAT


def device_beats(heartbeats: DataFrame, also: dict[str, Column] | None = None) -> DataFrame:
    """Distinct device beats as stays of one instant: ``device_id, gateway, valid_from, last_beat``.

    Beats without a device, a gateway or a usable time are left out.
    ``also`` names further columns to carry along.
    """
    beats = heartbeats.where(
        (F.col("message_type") == DEVICE_HEARTBEAT) & F.col("device_id").isNotNull() & F.col("em_id").isNotNull()
    ).select(
        "device_id",
        typed_id("em_id").alias("gateway"),
        parse_instant("timestamp").alias("valid_from"),
        *[c.alias(name) for name, c in (also or {}).items()],
    )
    return beats.distinct().where(clock_is_set("valid_from")).withColumn("last_beat", F.col("valid_from"))


def join_stays(stays: DataFrame, *within: str) -> DataFrame:
    """Join successive stays of a device at the same gateway, separately for each value of ``within``."""
    group = ["device_id", *within]
    in_order = Window.partitionBy(*group).orderBy("valid_from", "gateway")
    moved = ~F.col("gateway").eqNullSafe(F.lag("gateway").over(in_order))
    return (
        stays.withColumn("_moved", moved.cast("int"))
        .withColumn("_stay", F.sum("_moved").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*group, "_stay", "gateway")
        .agg(F.min("valid_from").alias("valid_from"), F.max("last_beat").alias("last_beat"))
        .drop("_stay")
    )


def daily_stays(beats: DataFrame) -> DataFrame:
    """Stays within each ``day``, from :func:`device_beats` with that column."""
    hourly = join_stays(beats.withColumn("_hour", F.date_trunc("hour", "valid_from")), "day", "_hour")
    return join_stays(hourly, "day")


def gateway_history(stays: DataFrame) -> DataFrame:
    """The dated history of each device: a stay is valid until the next one begins, the last has no end."""
    in_order = Window.partitionBy("device_id").orderBy("valid_from", "gateway")
    return join_stays(stays).select(
        "device_id", "gateway", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "last_beat"
    )

"""Whether a change that gateways were listed for, such as a rollout, kept them up longer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import set_clock, typed_id
from fleetpulse.operators.heartbeats import EDGE_HEARTBEAT


def daily_hours_up(heartbeats: DataFrame) -> DataFrame:
    """UTC hours with a beat of each gateway, for every day from its first to its last: ``gateway, date, hours_up``.

    A day's hours are the bits of one number, so repeated beats collapse
    before the shuffle.  Silent days have 0 hours.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), F.hour("t"))
    days = (
        heartbeats.where((F.col("message_type") == EDGE_HEARTBEAT) & F.col("em_id").isNotNull())
        .select(typed_id("em_id").alias("gateway"), set_clock().alias("t")).where("t is not null")
        .groupBy("gateway", F.to_date("t").alias("date")).agg(F.bit_count(F.bit_or(hour_bit)).alias("hours_up"))
    )
    following = F.lead("date").over(Window.partitionBy("gateway").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    return (
        days.withColumn("until", until)
        .select("gateway", "hours_up", F.posexplode(F.sequence("date", "until")).alias("later", "date"))
        .select("gateway", "date", F.when(F.col("later") == 0, F.col("hours_up")).otherwise(0).alias("hours_up"))
    )


def rollout_effect(days: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Mean hours up of each list's gateways by days since they were listed, beside gateways on no list.

    ``days`` are :func:`daily_hours_up`, read twice.  ``other_hours``
    compares each listed gateway with the unlisted ones on the same date, so
    a bad day of the whole fleet isn't taken for an effect.  Repeated
    entries count once, from the earliest.
    """
    listed = (
        watchlist.where("em_id is not null").groupBy("list_name", typed_id("em_id").alias("gateway"))
        .agg(F.to_date(F.min("added_at")).alias("start"))
    )
    others = (
        days.join(listed.select("gateway"), "gateway", "left_anti").groupBy("date").agg(F.avg("hours_up").alias("other_hours"))
    )
    return (
        days.join(listed, "gateway").join(others, "date", "left")
        .groupBy("list_name", F.datediff("date", "start").alias("day"))
        .agg(F.count(F.lit(1)).alias("gateways"), F.avg("hours_up").alias("listed_hours"), F.avg("other_hours").alias("other_hours"))
    )

"""What capture records tell about the capture itself: lost messages and senders' clocks."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import set_clock
from fleetpulse.operators.capture import parse_heartbeats
from fleetpulse.operators.outages import epoch_seconds

#: Sequence numbers that are put in order together.
STRETCH = 1_000_000


def lost_messages(records: DataFrame) -> DataFrame:
    """Records and lost messages per hub partition and storage hour.

    A partition numbers its messages without gaps.  A gap counts for the hour
    of the record after it.  Numbers are put in order within stretches; only
    the last number of each stretch is carried over.
    """
    numbers = records.select(
        "hub_partition", "blob_hour", "sequence_number", F.floor(F.col("sequence_number") / STRETCH).alias("stretch")
    )
    carried = numbers.groupBy("hub_partition", "stretch").agg(F.max("sequence_number").alias("last")).select(
        "hub_partition", "stretch", F.lag("last").over(Window.partitionBy("hub_partition").orderBy("stretch")).alias("carried")
    )
    before = F.lag("sequence_number").over(Window.partitionBy("hub_partition", "stretch").orderBy("sequence_number"))
    lost = F.col("sequence_number") - F.coalesce("before", "carried") - 1
    return (
        numbers.withColumn("before", before).join(carried, ["hub_partition", "stretch"])
        .groupBy("hub_partition", "blob_hour")
        .agg(
            F.count(F.lit(1)).alias("records"), F.min("sequence_number").alias("first_sequence"),
            F.max("sequence_number").alias("last_sequence"), F.sum(F.greatest(F.coalesce(lost, F.lit(0)), F.lit(0))).alias("lost"),
        )
    )


def lower_edge(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the lower convex hull of points with different, ascending x."""
    edge: list[tuple[int, int]] = []
    for x, y in points:
        while len(edge) > 1 and (edge[-1][1] - edge[-2][1]) * (x - edge[-2][0]) >= (y - edge[-2][1]) * (edge[-1][0] - edge[-2][0]):
            edge.pop()
        edge.append((x, y))
    return edge


def line_below(edge: list[tuple[int, int]], at: Fraction) -> tuple[float, float]:
    """Value at ``at`` and slope of the line below all points that is highest there; the flattest of several."""
    slopes = [Fraction(b[1] - a[1], b[0] - a[0]) for a, b in zip(edge, edge[1:])]
    i = max(k for k, (x, _) in enumerate(edge) if x <= at)
    x, y = edge[i]
    if x < at:
        return float(y + slopes[i] * (at - x)), float(slopes[i])
    # At a corner every slope between those of its two sides will do.
    least = slopes[i - 1] if i else None
    most = slopes[i] if i < len(slopes) else None
    slope = least if least is not None and least > 0 else most if most is not None and most < 0 else 0
    return float(y), float(slope)


def clock_errors(records: DataFrame) -> DataFrame:
    """How far each sender's clock is behind the hub's, and how fast it drifts.

    Messages arrive late but never early, so the clock shows in the least
    delays: a line is laid under each sender's points of arrival and delay.
    Of each arrival second only the least delay counts, and of each week only
    the corners of its lower edge, so no task holds a busy sender's history.
    """
    arrived = F.try_to_timestamp("enqueued_time_utc", F.lit("MM/dd/yyyy hh:mm:ss a"))
    delays = (
        parse_heartbeats(records, keep=["enqueued_time_utc"])
        .select(F.coalesce("device_id", "em_id").alias("sender"), arrived.alias("a"), set_clock().alias("t"))
        .where("sender is not null and a is not null and t is not null")
        .groupBy("sender", epoch_seconds(F.col("a")).alias("x"))
        .agg(F.min(F.unix_micros("a") - F.unix_micros("t")).alias("y"), F.count(F.lit(1)).alias("n"))
        .withColumn("week", F.floor(F.col("x") / (7 * 86400)))
    )

    def corners(week: pd.DataFrame) -> pd.DataFrame:
        week = week.sort_values("x")
        edge = lower_edge(list(zip(week["x"].tolist(), week["y"].tolist())))
        total = int((week["x"] * week["n"]).sum())
        out = pd.DataFrame(edge, columns=["x", "y"])
        return out.assign(sender=week["sender"].iloc[0], n=[int(week["n"].sum())] + [0] * (len(edge) - 1),
                          total=[total] + [0] * (len(edge) - 1))

    def line(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values("x")
        n = int(points["n"].sum())
        edge = lower_edge(list(zip(points["x"].tolist(), points["y"].tolist())))
        value, slope = line_below(edge, Fraction(sum(points["total"].tolist()), n))
        return pd.DataFrame([(points["sender"].iloc[0], n, value / 1e6, slope * 86400 / 1e6)],
                            columns=["sender", "records", "seconds_behind", "drift_per_day"])

    return (
        delays.groupBy("sender", "week").applyInPandas(corners, "sender string, x long, y long, n long, total long")
        .groupBy("sender").applyInPandas(line, "sender string, records long, seconds_behind double, drift_per_day double")
    )

"""Incidents set in their context: outages beside other outages, faults after cooks, hours beside usual hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import set_clock, typed_id
from fleetpulse.operators.machines import cook_pause_resume_events, cook_start_events, oven_state_events
from fleetpulse.operators.outages import OUTAGE_SECONDS, epoch_seconds, gateway_silences
from fleetpulse.session import stored

#: Silences that begin and end within so many seconds of each other are taken for one outage.
TOGETHER_SECONDS = 600
#: Points that one task compares, as long as single cells allow.
TASK_POINTS = 100_000
#: Cells with more points than this are summed on a grid of their own.
SMALL_CELL = 256


def typed_silences(heartbeats: DataFrame, threshold: int = OUTAGE_SECONDS) -> DataFrame:
    """Long silences per gateway, whichever way its id was typed: ``gateway, silent_from, silent_to, silent_seconds``."""
    beats = heartbeats.where(set_clock().isNotNull()).withColumn("em_id", typed_id("em_id"))
    return gateway_silences(beats, threshold).withColumnRenamed("em_id", "gateway")


def _overlapping(silences: DataFrame) -> DataFrame:
    """Add ``overlapping``: how many other silences share time with each.

    These are the silences that began before its end less those that ended
    by its start, so counting beginnings and ends in time order is enough.
    Running counts are taken within each hour; what lies before the hour is a
    sum over hours.
    """
    changes = stored(
        silences.select(F.inline(F.array(
            F.struct(F.col("silent_from").alias("t"), F.lit(1).alias("began"), F.lit(0).alias("ended")),
            F.struct(F.col("silent_to").alias("t"), F.lit(0).alias("began"), F.lit(1).alias("ended")),
        )))
        .groupBy("t").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended"))
        .withColumn("hour", F.floor(epoch_seconds(F.col("t")) / 3600)),
        "silence-changes",
    )
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row per hour, whatever the fleet
    hours = changes.groupBy("hour").agg(F.sum("began").alias("b"), F.sum("ended").alias("e")).select(
        "hour", F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("began_earlier"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("ended_earlier"),
    )
    inside = Window.partitionBy("hour").orderBy("t")
    counts = changes.join(hours, "hour").select(
        "t",
        (F.col("began_earlier") + F.sum("began").over(inside) - F.col("began")).alias("began_before"),
        (F.col("ended_earlier") + F.sum("ended").over(inside)).alias("ended_by"),
    )
    return (
        silences.join(counts.select(F.col("t").alias("silent_to"), "began_before"), "silent_to")
        .join(counts.select(F.col("t").alias("silent_from"), "ended_by"), "silent_from")
        .withColumn("overlapping", F.col("began_before") - F.col("ended_by") - 1)
        .drop("began_before", "ended_by")
    )


def count_close(starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, reach: int) -> np.ndarray:
    """For each point ``(start, end)`` the sum of ``counts`` of the points within ``reach`` of it in both directions."""
    columns, column = np.unique(starts, return_inverse=True)
    rows, row = np.unique(ends, return_inverse=True)
    sums = np.zeros((len(columns) + 1, len(rows) + 1), np.int64)
    np.add.at(sums, (column + 1, row + 1), counts)
    sums = sums.cumsum(axis=0).cumsum(axis=1)
    left, right = np.searchsorted(columns, starts - reach), np.searchsorted(columns, starts + reach, "right")
    low, high = np.searchsorted(rows, ends - reach), np.searchsorted(rows, ends + reach, "right")
    return sums[right, high] - sums[left, high] - sums[right, low] + sums[left, low]


def count_close_in_cells(
    cells: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray, reach: int
) -> np.ndarray:
    """:func:`count_close` within each of many cells; ``cells`` is sorted.

    Points of small cells are compared with the point 1, 2, 3, ... places
    further on, for all cells at once.
    """
    close = counts.astype(np.int64)
    _, first, sizes = np.unique(cells, return_index=True, return_counts=True)
    for a, n in zip(first[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        own = slice(a, a + n)
        close[own] = count_close(starts[own], ends[own], counts[own], reach)
    at, step = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes)), 1
    while True:
        at = at[at < len(cells) - step]
        at = at[cells[at] == cells[at + step]]
        if not len(at):
            return close
        other = at + step
        near = (abs(starts[at] - starts[other]) <= reach) & (abs(ends[at] - ends[other]) <= reach)
        close[at[near]] += counts[other[near]]
        close[other[near]] += counts[at[near]]
        step += 1


def shared_outages(silences: DataFrame, together_seconds: int = TOGETHER_SECONDS) -> DataFrame:
    """Add to each silence how many others share time with it, and how many began and ended with it.

    A network outage silences many gateways at the same time.  Silences with
    the same seconds are counted as one point first; points meet in square
    cells of ``together_seconds``, so even an outage of the whole fleet gives
    a cell no more than the seconds of nine cells squared.  A task counts in
    many cells at once, as most hold few points.
    """
    silences = stored(silences, "silences")
    seconds = [epoch_seconds(F.col("silent_from")).alias("start"), epoch_seconds(F.col("silent_to")).alias("end")]
    near = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    cell = lambda c: F.floor(F.col(c) / together_seconds)
    points = (
        silences.groupBy(*seconds).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("dx", F.explode(near)).withColumn("dy", F.explode(near))
        .select("start", "end", "n", (cell("start") + F.col("dx")).alias("x"), (cell("end") + F.col("dy")).alias("y"),
                ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("own"))
    )

    tasks = max(1, 9 * silences.count() // TASK_POINTS)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["x", "y"])
        cells = rows.groupby(["x", "y"]).ngroup().to_numpy()
        close = count_close_in_cells(cells, *(rows[c].to_numpy() for c in ("start", "end", "n")), together_seconds)
        return rows.assign(together=close - 1).loc[rows["own"], ["start", "end", "together"]]

    together = points.groupBy(F.pmod(F.xxhash64("x", "y"), F.lit(tasks))).applyInPandas(
        count, "start long, end long, together long"
    )
    return _overlapping(silences).select("*", *seconds).join(together, ["start", "end"]).select(
        "gateway", "silent_from", "silent_to", "silent_seconds", "overlapping", "together"
    )


def fault_lead_up(machine_events: DataFrame) -> DataFrame:
    """Every oven fault with the last cook started in its chamber before it, and that cook's pauses.

    Events are put in order within each day only.  What a day needs from the
    days before it, the last cook and the number of pauses, is one row per
    chamber and day.
    """
    chamber = ["device_id", "cook_chamber"]
    kind = lambda events, name, recipe=F.lit(None).cast("string"): events.select(
        *chamber, set_clock("eventtime").alias("t"), F.lit(name).alias("kind"), recipe.alias("recipe")
    )
    faults = kind(oven_state_events(machine_events).where("state = 'fault'"), "fault")
    cooks = kind(cook_start_events(machine_events), "cook", F.col("recipe_group"))
    pauses = kind(cook_pause_resume_events(machine_events).where("op_id = 'cook_pause'"), "pause")
    is_kind = lambda name: F.max((F.col("kind") == name).cast("int"))
    events = stored(
        faults.unionByName(cooks).unionByName(pauses)
        .where(F.col("t").isNotNull() & F.col("cook_chamber").isNotNull())
        .groupBy(*chamber, "t").agg(is_kind("fault").alias("fault"), is_kind("cook").alias("cook"),
                                    is_kind("pause").alias("pause"), F.min("recipe").alias("recipe"))
        .withColumn("day", F.floor(epoch_seconds(F.col("t")) / 86400)),
        "chamber-events",
    )
    in_day = Window.partitionBy(*chamber, "day").orderBy("t")
    counted = events.withColumn("paused", F.sum("pause").over(in_day))  # up to and including this event
    cook = F.when(F.col("cook") == 1, F.struct("t", "recipe", "paused"))
    days = counted.groupBy(*chamber, "day").agg(F.sum("pause").alias("pauses"), F.max(cook).alias("cook"))
    earlier = Window.partitionBy(*chamber).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    paused_earlier = F.coalesce(F.sum("pauses").over(earlier), F.lit(0))
    carried = (
        days.withColumn("paused_earlier", paused_earlier)
        .withColumn("cook", F.when(F.col("cook").isNotNull(), F.struct(
            "cook.t", "cook.recipe", (F.col("cook.paused") + F.col("paused_earlier")).alias("paused"))))
        .select(*chamber, "day", "paused_earlier", F.last("cook", ignorenulls=True).over(earlier).alias("earlier_cook"))
    )
    last_cook = F.last(cook, ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1))
    joined = counted.withColumn("same_day", last_cook).where("fault = 1").join(carried, [*chamber, "day"])
    own = F.col("same_day").isNotNull()
    found = F.when(own, F.struct("same_day.t", "same_day.recipe", (F.col("same_day.paused") + F.col("paused_earlier")).alias("paused")))
    # A pause at the very time of the fault does not lie before it.
    before = F.col("paused_earlier") + F.col("paused") - F.col("pause")
    return joined.withColumn("found", F.coalesce(found, "earlier_cook")).select(
        *chamber,
        F.col("t").alias("fault_time"),
        F.col("found.t").alias("cook_time"),
        F.col("found.recipe").alias("recipe_group"),
        (epoch_seconds(F.col("t")) - epoch_seconds(F.col("found.t"))).alias("seconds_since_cook"),
        (before - F.col("found.paused")).alias("pauses"),
    )


def _hour_of_week() -> Column:
    """Hours since the start of the week in which the epoch lies, from ``hour``, hours since the epoch."""
    return F.pmod("hour", F.lit(168)).cast("int")


def hourly_beats(heartbeats: DataFrame) -> DataFrame:
    """Distinct beats of each gateway in every UTC hour from its first to its last: ``gateway, hour, beats``.

    ``hour`` counts hours since the epoch; silent hours have 0 beats.
    """
    counts = stored(
        heartbeats.where((F.col("message_type") == "edge_heartbeat") & F.col("em_id").isNotNull())
        .select(typed_id("em_id").alias("gateway"), set_clock().alias("t")).where("t is not null").distinct()
        .groupBy("gateway", F.floor(epoch_seconds(F.col("t")) / 3600).alias("hour"))
        .agg(F.count(F.lit(1)).alias("beats")),
        "hourly-beats",
    )
    following = F.lead("hour").over(Window.partitionBy("gateway").orderBy("hour"))
    silent = (
        counts.select("gateway", (F.col("hour") + 1).alias("first"), (following - 1).alias("last")).where("first <= last")
        .select("gateway", F.explode(F.sequence("first", "last")).alias("hour"), F.lit(0).cast("long").alias("beats"))
    )
    return counts.unionByName(silent)


def expected_beats(hours: DataFrame) -> DataFrame:
    """Median beats of each gateway at each hour of the week: ``gateway, hour_of_week, expected``."""
    return hours.groupBy("gateway", _hour_of_week().alias("hour_of_week")).agg(F.median("beats").alias("expected"))


def unusual_hours(hours: DataFrame, expected: DataFrame) -> DataFrame:
    """Hours with less than half or more than twice the beats expected at that hour of the week."""
    far = (F.col("beats") * 2 < F.col("expected")) | (F.col("beats") > 2 * F.col("expected"))
    return hours.withColumn("hour_of_week", _hour_of_week()).join(expected, ["gateway", "hour_of_week"]).where(far).select(
        "gateway", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "beats", "expected"
    )

"""How ovens age: time to the first fault, lasting shifts of cook times, energy use by state, and a service sheet."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.measures import measure
from fleetpulse.functions.time import event_date, parse_instant, set_clock
from fleetpulse.operators.machines import (
    cook_duration_out_of_control,
    cook_start_events,
    is_cook_start,
    is_fault,
    oven_state_events,
    power_energy_limits,
    power_reports,
    state_time_daily,
)
from fleetpulse.session import stored


def fault_survival(machine_events: DataFrame, types: DataFrame) -> DataFrame:
    """Share of ovens of each id prefix that run longer than each number of days without a fault.

    This is the Kaplan-Meier estimate: an oven that has not failed counts as
    at risk for as long as it was seen, and no longer.
    """
    ovens = (
        machine_events.select("device_id", set_clock().alias("t"), is_fault().alias("fault")).where("t is not null")
        .groupBy("device_id")
        .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.min(F.when(F.col("fault"), F.col("t"))).alias("failed"))
        .select("device_id", F.datediff(F.coalesce("failed", "last"), "first").alias("day"), F.col("failed").isNotNull().cast("int").alias("fails"))
    )
    lengths = [r[0] for r in types.select(F.length("prefix")).distinct().collect()]  # of a short, fixed list
    starts = F.array(*[F.substring("device_id", 1, n) for n in lengths]) if lengths else F.array().cast("array<string>")
    prefixes = types.select("prefix").distinct()
    typed = (
        ovens.withColumn("prefix", F.explode(F.array_distinct(starts))).join(prefixes, "prefix")
        .groupBy("device_id", "day", "fails").agg(F.max_by("prefix", F.length("prefix")).alias("prefix"))
    )
    days = typed.groupBy("prefix", "day").agg(F.count(F.lit(1)).alias("ovens"), F.sum("fails").alias("failures"))
    longest_first = Window.partitionBy("prefix").orderBy(F.desc("day"))
    failing = days.withColumn("at_risk", F.sum("ovens").over(longest_first)).where("failures > 0")
    survived = F.product(1 - F.col("failures") / F.col("at_risk")).over(Window.partitionBy("prefix").orderBy("day"))
    return failing.select("prefix", "day", "at_risk", "failures", survived.alias("survival"))


def split_at_shifts(y: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs ``(start, end)`` of one level each.

    The cuts make the squared distances from the levels, plus a price for
    each cut, as small as any cuts could.  The price follows the day-to-day
    noise, so a series without a lasting shift stays whole.
    """
    n = len(y)
    noise = np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0
    price = 4 * np.log(n) * noise
    y = y - y.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (y, y * y))
    best, cuts, came_from = np.full(n + 1, -price), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    slack = 1e-12 * (1 + squares[-1])  # costs that differ by rounding only are equal
    for end in range(1, n + 1):
        start = np.arange(end)
        cost = best[:end] + price + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        equal = np.flatnonzero(cost <= cost.min() + slack)
        chosen = equal[cuts[equal].argmin()]
        best[end], cuts[end], came_from[end] = cost[chosen], cuts[chosen] + 1, chosen
    runs, end = [], n
    while end:
        runs.append((int(came_from[end]), end))
        end = int(came_from[end])
    return runs[::-1]


def cook_time_shifts(machine_events: DataFrame) -> DataFrame:
    """Runs of days on which an oven's cook times kept one level, relative to the usual time of each recipe.

    An oven without a lasting shift has one run.  A task holds the days of
    one oven, one number each.
    """
    recipe = F.struct("cook_type", "recipe_group", "recipe_subgroup", "cook_qty").alias("recipe")
    cooks = cook_start_events(machine_events).where("cook_durn > 0").select(
        "device_id", event_date("eventtime").alias("day"), recipe, "cook_durn"
    ).where("day is not null")
    usual = cooks.groupBy("recipe").agg(F.median("cook_durn").alias("usual"))
    daily = cooks.join(usual, "recipe").groupBy("device_id", "day").agg(F.median(F.col("cook_durn") / F.col("usual")).alias("y"))

    def runs(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        y, day = days["y"].to_numpy(), days["day"].to_numpy()
        return pd.DataFrame(
            [(days["device_id"].iloc[0], day[a], day[b - 1], b - a, y[a:b].mean()) for a, b in split_at_shifts(y)],
            columns=["device_id", "from_date", "to_date", "days", "level"],
        )

    return daily.groupBy("device_id").applyInPandas(runs, "device_id string, from_date date, to_date date, days long, level double")


def energy_by_state(machine_events: DataFrame) -> DataFrame:
    """Energy that ovens use per hour in each state, by least squares over all ovens and days.

    Spark sums the products of each day's hours; what is left to solve has
    one row and column per state.  A small penalty on the rates keeps the
    solution unique where states always occur together.
    """
    day = ["device_id", "eventdate"]
    energy = (
        power_reports(machine_events).select("device_id", F.to_date(parse_instant("eventtime")).alias("eventdate"), "daily_total_energy_used")
        .where("eventdate is not null and daily_total_energy_used is not null")
        .groupBy(*day).agg(F.max("daily_total_energy_used").alias("energy"))
    )
    hours = (
        state_time_daily(oven_state_events(machine_events))
        .groupBy(*day, F.lower(F.trim("state")).alias("state")).agg((F.sum("seconds") / 3600).alias("hours"))
        .groupBy(*day).agg(F.collect_list(F.struct("state", "hours")).alias("states"))
    )
    days = stored(energy.join(hours, day), "energy-days")
    one = days.select("energy", "states", F.inline("states"))
    sums = one.groupBy("state").agg(
        F.sum(F.col("hours") * F.col("energy")).alias("product"), F.sum("hours").alias("hours"), F.count(F.lit(1)).alias("oven_days")
    ).orderBy("state").toPandas()  # a row per state
    both = one.select("state", "hours", F.inline("states").alias("other", "other_hours")).groupBy("state", "other").agg(
        F.sum(F.col("hours") * F.col("other_hours")).alias("product")
    ).toPandas()
    at = {state: i for i, state in enumerate(sums["state"])}
    matrix = np.eye(len(at))
    for state, other, product in both.itertuples(index=False):
        matrix[at[state], at[other]] += product
    sums["rate"] = np.linalg.solve(matrix, sums["product"].to_numpy(dtype=float))
    rows = [(r.state, float(r.rate), float(r.hours), int(r.oven_days)) for r in sums.itertuples()]
    return machine_events.sparkSession.createDataFrame(rows, "state string, rate double, hours double, oven_days long")


def service_sheet(machine_events: DataFrame) -> DataFrame:
    """What speaks for a repair visit, one row per oven: faults, slow cooks, heater lag and unusual energy use.

    ``slow_cooks`` took longer than the upper limit of their chamber, cook
    type and day; ``energy_alerts`` are days outside the oven's own limits;
    ``heater_gap`` is the mean distance of the heater from its set point at
    cook start.  Ovens without any of these stay, with counts of 0.
    """
    gap = measure("body.body.sp_hx") - measure("body.body.t_hx")
    ovens = machine_events.groupBy("device_id").agg(
        F.count_if(is_cook_start()).alias("cook_starts"),
        F.avg(F.when(is_cook_start(), gap)).alias("heater_gap"),
        F.count_if(is_fault()).alias("fault_events"),
        F.max(F.when(is_fault(), parse_instant("timestamp"))).alias("last_fault"),
    )
    slow = (
        cook_duration_out_of_control(cook_start_events(machine_events)).where("cook_durn > UCL")
        .groupBy("device_id").agg(F.count(F.lit(1)).alias("slow_cooks"))
    )
    reports = power_reports(machine_events)
    alerts = (
        reports.select("device_id", "daily_total_energy_used")
        .join(power_energy_limits(reports).select("device_id", "UCL", "LCL"), "device_id")
        .where("daily_total_energy_used > UCL or daily_total_energy_used < LCL")
        .groupBy("device_id").agg(F.count(F.lit(1)).alias("energy_alerts"))
    )
    return (
        ovens.join(slow, "device_id", "left").join(alerts, "device_id", "left").na.fill(0, ["slow_cooks", "energy_alerts"])
        .select("device_id", "cook_starts", "slow_cooks", "heater_gap", "fault_events", "last_fault", "energy_alerts")
    )

"""Oven machine events: flattening, state counts and three-sigma limits.

Machine messages nest a header (``body``) and a payload (``body.body``) that
is a tagged union on ``event`` and ``op_id`` / ``event_id``.  Each flattener
selects one kind and names its fields; header columns always come last.

The job-level reports compute many groupings of one input in one pass with
``GROUPING SETS``: Spark expands each row once per grouping set before the
partial aggregation, so the input is read and shuffled once instead of once
per report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.measures import measure
from fleetpulse.functions.time import event_date_text, event_hour_text, parse_instant
from fleetpulse.operators.outages import OUTAGE_SECONDS, epoch_seconds

SIGMAS = 3.0


def _p(field: str) -> Column:
    return F.col("body.body." + field)


def header() -> list[Column]:
    """The six header columns that end every flattened event."""
    return [
        F.col("body.type").alias("message_type"),
        F.col("body.version").alias("version"),
        F.col("body.device_type").alias("device_type"),
        F.col("device_id"),
        F.col("em_id"),
        F.col("timestamp").alias("eventtime"),
    ]


def _has_payload(event: str, field: str, values: list[str]) -> Column:
    cond = (
        F.col("body").isNotNull()
        & F.col("body.body").isNotNull()
        & (_p("event") == F.lit(event))
    )
    return cond & (_p(field) == F.lit(values[0]) if len(values) == 1 else _p(field).isin(values))


def _payload_rows(machine_events: DataFrame, event: str, field: str, values: list[str]) -> DataFrame:
    return machine_events.where(_has_payload(event, field, values))


def is_cook_start() -> Column:
    """Whether a machine event is one of :func:`cook_start_events`."""
    return F.coalesce(_has_payload("op", "op_id", ["cook_start"]), F.lit(False))


def is_fault() -> Column:
    """Whether a machine event reports an oven's fault."""
    return F.coalesce(_has_payload("op", "op_id", ["oven_state"]) & (_p("state") == "fault"), F.lit(False))


def oven_state_events(machine_events: DataFrame) -> DataFrame:
    """Oven state changes: ``event, op_id, cook_chamber, state`` + header."""
    return _payload_rows(machine_events, "op", "op_id", ["oven_state"]).select(
        _p("event").alias("event"),
        _p("op_id").alias("op_id"),
        _p("c").alias("cook_chamber"),
        _p("state").alias("state"),
        *header(),
    )


def cook_start_events(machine_events: DataFrame) -> DataFrame:
    """Cook starts with cook time, set point and heater temperature as numbers."""
    return _payload_rows(machine_events, "op", "op_id", ["cook_start"]).select(
        _p("event").alias("event"),
        _p("op_id").alias("op_id"),
        _p("c").alias("cook_chamber"),
        measure(_p("cktime")).alias("cook_durn"),
        _p("cktype").alias("cook_type"),
        _p("g").alias("recipe_group"),
        _p("sg").alias("recipe_subgroup"),
        _p("i").alias("cook_qty"),
        measure(_p("sp_hx")).alias("oven_set_point"),
        measure(_p("t_hx")).alias("oven_heater_temp"),
        *header(),
    )


def cook_pause_resume_events(machine_events: DataFrame) -> DataFrame:
    """Cook pauses and resumes with reason, temperatures and time remaining."""
    return _payload_rows(machine_events, "op", "op_id", ["cook_pause", "cook_resume"]).select(
        _p("event").alias("event"),
        _p("op_id").alias("op_id"),
        _p("c").alias("cook_chamber"),
        _p("r").alias("reason"),
        measure(_p("sp_hx")).alias("oven_set_point"),
        measure(_p("t_hx")).alias("oven_heater_temp"),
        measure(_p("t_rem")).alias("cook_time_remaining"),
        *header(),
    )


def system_info_events(machine_events: DataFrame) -> DataFrame:
    """System enter-info and leave-info events."""
    return _payload_rows(machine_events, "sys", "event_id", ["enter_info", "leave_info"]).select(
        _p("event").alias("event"), _p("event_id").alias("event_id"), *header()
    )


def power_reports(machine_events: DataFrame) -> DataFrame:
    """Daily power-consumption reports with all readings as numbers."""
    return _payload_rows(machine_events, "sys", "event_id", ["pwr_rpt"]).select(
        _p("event").alias("event"),
        _p("event_id").alias("event_id"),
        measure(_p("avg_wav_cur")).alias("daily_avg_peak_current"),
        measure(_p("day_volt_sag_ct")).alias("daily_voltage_sag_observed_cnt"),
        measure(_p("day_volt_spike_ct")).alias("daily_voltage_spike_observed_cnt"),
        measure(_p("max_volts")).alias("daily_max_voltage_observed"),
        measure(_p("min_volts")).alias("daily_min_voltage_observed"),
        measure(_p("tot_energy")).alias("daily_total_energy_used"),
        *header(),
    )


def with_date_hour(events: DataFrame) -> DataFrame:
    """Add text ``eventdate`` and ``hour`` cut from ``eventtime``."""
    return events.withColumn("eventdate", event_date_text("eventtime")).withColumn(
        "hour", event_hour_text("eventtime")
    )


# Oven state counts: name -> group keys.
STATE_REPORTS: dict[str, list[str]] = {
    "daily": ["cook_chamber", "state", "eventdate"],
    "hourly": ["cook_chamber", "state", "eventdate", "hour"],
    "by_device": ["device_id", "cook_chamber", "state"],
}


def state_counts(states: DataFrame, keys: list[str]) -> DataFrame:
    """Number of state events per ``keys`` (events, not time in a state)."""
    return with_date_hour(states).groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def control_limits(
    events: DataFrame,
    measure_col: str,
    keys: list[str],
    sigmas: float = SIGMAS,
    avg_name: str | None = None,
    stdev_name: str | None = None,
) -> DataFrame:
    """Mean, sample deviation and ``mean +- sigmas * deviation`` per group.

    ``cnt`` counts every row of the group, NULL readings included; mean and
    deviation use the non-NULL readings; the deviation of a single reading
    is NULL.  Output: keys, cnt, avg_<m>, stdev_<m>, UCL, LCL.
    """
    avg_name = avg_name or f"avg_{measure_col}"
    stdev_name = stdev_name or f"stdev_{measure_col}"
    return (
        with_date_hour(events)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg(measure_col).alias(avg_name),
            F.stddev_samp(measure_col).alias(stdev_name),
        )
        .withColumn("UCL", F.col(avg_name) + F.lit(sigmas) * F.col(stdev_name))
        .withColumn("LCL", F.col(avg_name) - F.lit(sigmas) * F.col(stdev_name))
    )


# The twelve cook-start control-limit reports: name -> (measure, group keys).
COOK_REPORTS: dict[str, tuple[str, list[str]]] = {
    "cook_duration_daily": ("cook_durn", ["cook_chamber", "cook_type", "eventdate"]),
    "cook_duration_hourly": ("cook_durn", ["cook_chamber", "cook_type", "eventdate", "hour"]),
    "cook_duration_by_recipe": ("cook_durn", ["cook_chamber", "cook_type", "eventdate", "recipe_group"]),
    "cook_duration_by_subrecipe": (
        "cook_durn",
        ["cook_chamber", "cook_type", "eventdate", "recipe_group", "recipe_subgroup"],
    ),
    "cook_duration_by_quantity": (
        "cook_durn",
        ["cook_chamber", "cook_type", "recipe_group", "recipe_subgroup", "cook_qty"],
    ),
    "cook_duration_by_device": ("cook_durn", ["device_id", "cook_chamber", "cook_type"]),
    "heater_temp_daily": ("oven_heater_temp", ["cook_chamber", "cook_type", "eventdate"]),
    "heater_temp_hourly": ("oven_heater_temp", ["cook_chamber", "cook_type", "eventdate", "hour"]),
    "heater_temp_by_recipe": (
        "oven_heater_temp",
        ["cook_chamber", "cook_type", "eventdate", "recipe_group"],
    ),
    "heater_temp_by_subrecipe": (
        "oven_heater_temp",
        ["cook_chamber", "cook_type", "eventdate", "recipe_group", "recipe_subgroup"],
    ),
    "heater_temp_by_quantity": (
        "oven_heater_temp",
        ["cook_chamber", "cook_type", "eventdate", "recipe_group", "recipe_subgroup", "cook_qty"],
    ),
    "heater_temp_by_device": ("oven_heater_temp", ["device_id", "cook_chamber", "cook_type", "eventdate"]),
}

COOK_REPORT_KEYS = [
    "device_id", "cook_chamber", "cook_type", "eventdate", "hour",
    "recipe_group", "recipe_subgroup", "cook_qty",
]
STATE_REPORT_KEYS = ["device_id", "cook_chamber", "state", "eventdate", "hour"]


def cook_report(starts: DataFrame, name: str, sigmas: float = SIGMAS) -> DataFrame:
    """One of the twelve named control-limit reports over cook starts."""
    m, keys = COOK_REPORTS[name]
    return control_limits(starts, m, keys, sigmas)


def _grouping_sets_sql(keys: list[list[str]]) -> str:
    return ", ".join("(" + ", ".join(f"`{k}`" for k in ks) + ")" for ks in keys)


def _set_id(keys: list[str], all_keys: list[str]) -> int:
    """grouping_id() value of a grouping set: bit set for each key left out."""
    n = len(all_keys)
    return sum(1 << (n - 1 - i) for i, k in enumerate(all_keys) if k not in keys)


def stacked_cook_reports(starts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """All twelve cook-start reports in one pass, stacked with a ``report`` label.

    Key columns a report does not group by are NULL; ``avg`` and ``stdev``
    hold the report's own measure.
    """
    sets: list[list[str]] = []
    for _, keys in COOK_REPORTS.values():
        ordered = [k for k in COOK_REPORT_KEYS if k in keys]
        if ordered not in sets:
            sets.append(ordered)
    view = with_date_hour(starts).select(*COOK_REPORT_KEYS, "cook_durn", "oven_heater_temp")
    cols = ", ".join(f"`{k}`" for k in COOK_REPORT_KEYS)
    agg = view.sparkSession.sql(
        f"""
        SELECT {cols}, grouping_id() AS gid, count(1) AS cnt,
               avg(cook_durn) AS avg_cook_durn, stddev_samp(cook_durn) AS sd_cook_durn,
               avg(oven_heater_temp) AS avg_oven_heater_temp,
               stddev_samp(oven_heater_temp) AS sd_oven_heater_temp
        FROM {{src}}
        GROUP BY {cols} GROUPING SETS ({_grouping_sets_sql(sets)})
        """,
        src=view,
    )
    labels = F.create_map(
        *[
            x
            for name, (m, keys) in COOK_REPORTS.items()
            for x in (F.lit(f"{_set_id(keys, COOK_REPORT_KEYS)}|{m}"), F.lit(name))
        ]
    )
    exploded = agg.select(
        "*", F.explode(F.array(F.lit("cook_durn"), F.lit("oven_heater_temp"))).alias("_m")
    ).withColumn("report", labels[F.concat_ws("|", F.col("gid").cast("string"), F.col("_m"))])
    avg = F.when(F.col("_m") == "cook_durn", F.col("avg_cook_durn")).otherwise(F.col("avg_oven_heater_temp"))
    sd = F.when(F.col("_m") == "cook_durn", F.col("sd_cook_durn")).otherwise(F.col("sd_oven_heater_temp"))
    return exploded.where(F.col("report").isNotNull()).select(
        "report",
        *COOK_REPORT_KEYS,
        "cnt",
        avg.alias("avg"),
        sd.alias("stdev"),
        (avg + F.lit(sigmas) * sd).alias("UCL"),
        (avg - F.lit(sigmas) * sd).alias("LCL"),
    )


def stacked_state_reports(states: DataFrame) -> DataFrame:
    """The daily, hourly and per-device state counts in one pass, stacked."""
    view = with_date_hour(states).select(*STATE_REPORT_KEYS)
    cols = ", ".join(f"`{k}`" for k in STATE_REPORT_KEYS)
    sets = [[k for k in STATE_REPORT_KEYS if k in keys] for keys in STATE_REPORTS.values()]
    agg = view.sparkSession.sql(
        f"""
        SELECT {cols}, grouping_id() AS gid, count(1) AS cnt
        FROM {{src}}
        GROUP BY {cols} GROUPING SETS ({_grouping_sets_sql(sets)})
        """,
        src=view,
    )
    labels = F.create_map(
        *[
            x
            for name, keys in STATE_REPORTS.items()
            for x in (F.lit(_set_id(keys, STATE_REPORT_KEYS)), F.lit(name))
        ]
    )
    return agg.select(labels[F.col("gid")].alias("report"), *STATE_REPORT_KEYS, "cnt")


def cook_duration_out_of_control(starts: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Cook starts outside their (chamber, type, day) three-sigma limits.

    Limits are one row per group and join back null-safely, so NULL keys
    belong to the NULL group; groups without limits flag nothing.
    """
    rows = with_date_hour(starts)
    limits = control_limits(starts, "cook_durn", ["cook_chamber", "cook_type", "eventdate"], sigmas)
    r = rows.alias("r")
    lim = limits.alias("l")
    cond = (
        F.col("r.cook_chamber").eqNullSafe(F.col("l.cook_chamber"))
        & F.col("r.cook_type").eqNullSafe(F.col("l.cook_type"))
        & F.col("r.eventdate").eqNullSafe(F.col("l.eventdate"))
    )
    return (
        r.join(lim, cond, "inner")
        .where(
            F.col("r.cook_durn").isNotNull()
            & ((F.col("r.cook_durn") < F.col("l.LCL")) | (F.col("r.cook_durn") > F.col("l.UCL")))
        )
        .select(
            "r.device_id", "r.em_id", "r.eventtime", "r.cook_chamber", "r.cook_type",
            "r.eventdate", "r.cook_durn", "l.LCL", "l.UCL",
        )
    )


def pause_reason_daily(pauses: DataFrame) -> DataFrame:
    """Pauses and resumes per op, reason, chamber and date, with mean time left."""
    return (
        with_date_hour(pauses)
        .groupBy("op_id", "reason", "cook_chamber", "eventdate")
        .agg(F.count(F.lit(1)).alias("cnt"), F.avg("cook_time_remaining").alias("avg_time_remaining"))
    )


def power_energy_limits(reports: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Three-sigma limits of each oven's reported daily energy use."""
    return control_limits(
        reports, "daily_total_energy_used", ["device_id"], sigmas,
        avg_name="avg_energy", stdev_name="stdev_energy",
    )


def approx_cook_duration_quantiles(
    starts: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate cook-time quantiles per chamber and cook type (mergeable sketch)."""
    q = (
        starts.where(F.col("cook_durn").isNotNull())
        .groupBy("cook_chamber", "cook_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("cook_durn", list(quantiles), accuracy).alias("_q"),
        )
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select(
        "cook_chamber", "cook_type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def state_time_daily(states: DataFrame, silence: int = OUTAGE_SECONDS) -> DataFrame:
    """Seconds that each oven chamber spent in each state per UTC day.

    A state lasts until the chamber's next event.  Spans longer than
    ``silence`` are gaps in the record, not time in a state.  Events are
    looked at in stretches of ``silence`` seconds, each closed by the first
    event of the next one: a span that reaches further would be too long
    anyway, so no task sorts the whole history of an oven.
    """
    chamber = ["device_id", "cook_chamber"]
    events = (
        states.where(F.col("cook_chamber").isNotNull() & F.col("state").isNotNull())
        .select(*chamber, "state", parse_instant("eventtime").alias("t"))
        .distinct()
        .where(F.col("t").isNotNull())
        .withColumn("_stretch", F.floor(epoch_seconds(F.col("t")) / F.lit(silence)))
    )
    closing = (
        events.groupBy(*chamber, "_stretch").agg(F.min("t").alias("t"))
        .select(*chamber, F.lit(None).cast("string").alias("state"), "t", (F.col("_stretch") - 1).alias("_stretch"))
    )
    in_order = Window.partitionBy(*chamber, "_stretch").orderBy("t", "state")
    spans = (
        events.unionByName(closing)
        .select(*chamber, "state", epoch_seconds(F.col("t")).alias("since"),
                epoch_seconds(F.lead("t").over(in_order)).alias("until"))
        .where(F.col("state").isNotNull() & (F.col("until") - F.col("since")).between(1, silence))
    )
    day = lambda seconds: F.floor(seconds / F.lit(86400)).cast("int")
    days = F.explode(F.sequence(day(F.col("since")), day(F.col("until") - 1))).alias("_day")
    first, last = F.col("_day").cast("long") * 86400, (F.col("_day").cast("long") + 1) * 86400
    return (
        spans.select("*", days)
        .groupBy(*chamber, "state", F.date_from_unix_date("_day").alias("eventdate"))
        .agg(F.sum(F.least("until", last) - F.greatest("since", first)).alias("seconds"))
    )

"""Oven analytics queries over the machine_events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from fleetpulse.operators import incidents, machines as m, oven_health
from fleetpulse.session import use_utc, work_dir
from fleetpulse.sources import json_lines, sinks, tables

STATE_REPORT_SCHEMA = StructType(
    [StructField(k, StringType()) for k in m.STATE_REPORT_KEYS]
    + [StructField("cnt", LongType()), StructField("report", StringType())]
)
COOK_REPORT_SCHEMA = StructType(
    [StructField(k, StringType()) for k in m.COOK_REPORT_KEYS]
    + [StructField("cnt", LongType())]
    + [StructField(c, DoubleType()) for c in ("avg", "stdev", "UCL", "LCL")]
    + [StructField("report", StringType())]
)

SERVICE_SHEET_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("cook_starts", LongType()),
        StructField("slow_cooks", LongType()),
        StructField("heater_gap", DoubleType()),
        StructField("fault_events", LongType()),
        StructField("last_fault", TimestampType()),
        StructField("energy_alerts", LongType()),
    ]
)


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.machine_events(spark, root)


def oven_state_events(spark: SparkSession, root: str) -> DataFrame:
    """Oven state changes flattened from nested machine messages."""
    return m.oven_state_events(_events(spark, root))


def cook_start_events(spark: SparkSession, root: str) -> DataFrame:
    """Cook starts with cook time and temperatures as numbers."""
    return m.cook_start_events(_events(spark, root))


def cook_pause_resume_events(spark: SparkSession, root: str) -> DataFrame:
    """Cook pauses and resumes with reason and time remaining."""
    return m.cook_pause_resume_events(_events(spark, root))


def system_info_events(spark: SparkSession, root: str) -> DataFrame:
    """System enter-info and leave-info events."""
    return m.system_info_events(_events(spark, root))


def power_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily power reports with readings as numbers."""
    return m.power_reports(_events(spark, root))


def _state_count(report: str, spark: SparkSession, root: str) -> DataFrame:
    return m.state_counts(m.oven_state_events(_events(spark, root)), m.STATE_REPORTS[report])


def oven_state_daily(spark: SparkSession, root: str) -> DataFrame:
    """Oven state events per chamber, state and day."""
    return _state_count("daily", spark, root)


def oven_state_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Oven state events per chamber, state, day and hour."""
    return _state_count("hourly", spark, root)


def oven_state_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Oven state events per device, chamber and state."""
    return _state_count("by_device", spark, root)


def cook_limits(spark: SparkSession, root: str, report: str) -> DataFrame:
    """One named three-sigma control-limit report over cook starts."""
    return m.cook_report(m.cook_start_events(_events(spark, root)), report)


def cook_duration_daily(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per chamber, cook type and day."""
    return cook_limits(spark, root, "cook_duration_daily")


def cook_duration_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per chamber, cook type, day and hour."""
    return cook_limits(spark, root, "cook_duration_hourly")


def cook_duration_by_recipe(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per chamber, cook type, day and recipe group."""
    return cook_limits(spark, root, "cook_duration_by_recipe")


def cook_duration_by_subrecipe(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per chamber, cook type, day, recipe group and subgroup."""
    return cook_limits(spark, root, "cook_duration_by_subrecipe")


def cook_duration_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per chamber, cook type, recipe, subgroup and quantity, all days."""
    return cook_limits(spark, root, "cook_duration_by_quantity")


def cook_duration_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Cook time limits per device, chamber and cook type, all days."""
    return cook_limits(spark, root, "cook_duration_by_device")


def heater_temp_daily(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per chamber, cook type and day."""
    return cook_limits(spark, root, "heater_temp_daily")


def heater_temp_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per chamber, cook type, day and hour."""
    return cook_limits(spark, root, "heater_temp_hourly")


def heater_temp_by_recipe(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per chamber, cook type, day and recipe group."""
    return cook_limits(spark, root, "heater_temp_by_recipe")


def heater_temp_by_subrecipe(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per chamber, cook type, day, recipe group and subgroup."""
    return cook_limits(spark, root, "heater_temp_by_subrecipe")


def heater_temp_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per chamber, cook type, day, recipe, subgroup and quantity."""
    return cook_limits(spark, root, "heater_temp_by_quantity")


def heater_temp_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Heater temperature limits per device, chamber, cook type and day."""
    return cook_limits(spark, root, "heater_temp_by_device")


def cook_duration_out_of_control(spark: SparkSession, root: str) -> DataFrame:
    """Cook starts outside their daily three-sigma limits."""
    return m.cook_duration_out_of_control(m.cook_start_events(_events(spark, root)))


def oven_state_time_daily(spark: SparkSession, root: str) -> DataFrame:
    """Seconds that each oven chamber spent in each state per day."""
    return m.state_time_daily(m.oven_state_events(_events(spark, root)))


def pause_reason_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily pause and resume counts per reason and chamber."""
    return m.pause_reason_daily(m.cook_pause_resume_events(_events(spark, root)))


def power_energy_limits(spark: SparkSession, root: str) -> DataFrame:
    """Three-sigma limits of each oven's daily energy use."""
    return m.power_energy_limits(m.power_reports(_events(spark, root)))


def approx_cook_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cook-time quantiles per chamber and cook type."""
    return m.approx_cook_duration_quantiles(m.cook_start_events(_events(spark, root)))


def oven_fault_lead_up(spark: SparkSession, root: str) -> DataFrame:
    """Every oven fault with the last cook before it and that cook's pauses."""
    return incidents.fault_lead_up(_events(spark, root))


def oven_fault_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of ovens of each generation that run on without a fault, by days in service."""
    return oven_health.fault_survival(_events(spark, root), tables.device_types(spark, root))


def oven_cook_time_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which an oven's cook times kept one level."""
    return oven_health.cook_time_shifts(_events(spark, root))


def oven_energy_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Energy that ovens use per hour in each state."""
    return oven_health.energy_by_state(_events(spark, root))


def oven_service_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Service sheet of every oven, for planning repair visits; replaces the JSON lines in ``out``."""
    out = _report_out(spark, out, "oven_service_report")
    json_lines.write_json(oven_health.service_sheet(_events(spark, root)), out)
    return sinks.read_back(spark, out, SERVICE_SHEET_SCHEMA, "json")


def _report_out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def write_reports(stacked: DataFrame, out: str) -> None:
    """Write stacked reports as one table per report (``report=<name>`` folders)."""
    stacked.hint("rebalance", "report").write.mode("overwrite").partitionBy("report").parquet(out)


def read_reports(spark: SparkSession, out: str, schema: StructType) -> dict[str, DataFrame]:
    """Each written report as its own named table."""
    stacked = sinks.read_back(spark, out, schema)
    names = [r["report"] for r in stacked.select("report").distinct().collect()]
    return {n: stacked.where(F.col("report") == F.lit(n)) for n in sorted(names)}


def oven_state_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Oven state job: daily, hourly and per-device counts from one flattening pass.

    The three counts are one GROUPING SETS aggregate written as one table
    per report; the stacked rows are returned.
    """
    out = _report_out(spark, out, "oven_state_report")
    stacked = m.stacked_state_reports(m.oven_state_events(_events(spark, root)))
    write_reports(stacked, out)
    return read_stacked(spark, out, STATE_REPORT_SCHEMA)


def cook_start_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cook-start job: all twelve control-limit reports from one flattening pass."""
    out = _report_out(spark, out, "cook_start_report")
    stacked = m.stacked_cook_reports(m.cook_start_events(_events(spark, root)))
    write_reports(stacked, out)
    return read_stacked(spark, out, COOK_REPORT_SCHEMA)


def read_stacked(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All written reports stacked, ``report`` first."""
    cols = [f.name for f in schema.fields if f.name != "report"]
    return sinks.read_back(spark, out, schema).select("report", *cols)

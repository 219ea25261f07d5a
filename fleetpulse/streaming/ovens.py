"""Alerts on cook times that leave their usual limits, while machine events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.operators import machines
from fleetpulse.sources.schemas import MACHINE_EVENT_SCHEMA

ALERT_KEY = ["device_id", "eventtime", "cook_chamber", "cook_type", "cook_durn"]


def learn_limits(history: DataFrame) -> DataFrame:
    """Three-sigma limits of cook time per chamber and cook type, from past machine events."""
    limits = machines.control_limits(machines.cook_start_events(history), "cook_durn", ["cook_chamber", "cook_type"])
    return limits.where(F.col("UCL").isNotNull()).select("cook_chamber", "cook_type", "UCL", "LCL")


def cook_time_alerts(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Cook starts above or below the limits of their group, each once.

    NULL chambers and types are groups of their own.  On a stream, only the
    alerts raised so far are remembered.
    """
    start, limit = machines.cook_start_events(events).alias("start"), limits.alias("limit")
    group = F.lit(True)
    for name in ("cook_chamber", "cook_type"):
        group &= F.col(f"start.{name}").eqNullSafe(F.col(f"limit.{name}"))
    outside = (F.col("cook_durn") > F.col("UCL")) | (F.col("cook_durn") < F.col("LCL"))
    return (
        start.join(limit, group).where(outside)
        .select(*[F.col(f"start.{name}") for name in ALERT_KEY], "UCL", "LCL")
        .dropDuplicates(ALERT_KEY)
    )


def start_cook_time_alerts(
    spark: SparkSession, source: str, limits: DataFrame, out: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Run :func:`cook_time_alerts` over machine events landing in ``source``; alerts are added to ``out``."""
    reader = spark.readStream.schema(MACHINE_EVENT_SCHEMA)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    alerts = cook_time_alerts(reader.parquet(source), limits)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(out)

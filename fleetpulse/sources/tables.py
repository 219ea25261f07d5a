"""Reading the telemetry tables from a folder of Parquet files.

A data folder holds one Parquet dataset per table (``heartbeats.parquet``,
``machine_events.parquet``, ...).  Every read declares its schema, so no
inference pass runs and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "heartbeats": schemas.HEARTBEAT_SCHEMA,
    "machine_events": schemas.MACHINE_EVENT_SCHEMA,
    "capture_records": schemas.ENVELOPE_SCHEMA,
    "gateway_watchlist": schemas.WATCHLIST_SCHEMA,
    "device_types": schemas.DEVICE_TYPES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def heartbeats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "heartbeats")


def heartbeats_with_all_fields(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats with every column that any of their files has, for jobs that pass rows on."""
    return spark.read.option("mergeSchema", "true").parquet(table_path(root, "heartbeats"))


def machine_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_events")


def capture_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capture_records")


def gateway_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gateway_watchlist")


def device_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_types")


def day_folder(day: str) -> str:
    """'yyyy-MM-dd' to the storage folder prefix 'yyyy/MM/dd'."""
    return day.replace("-", "/")


def in_folders(prefixes: Iterable[str], column: str = "blob_hour") -> Column:
    """True for rows filed under any of the storage folder prefixes.

    Written as an OR of ``startswith`` so that Parquet row groups outside the
    folders are skipped by the pushed-down string-prefix filters.
    """
    cond = F.lit(False)
    for p in dict.fromkeys(prefixes):
        cond = cond | F.col(column).startswith(p)
    return cond


def in_day_folders(days: Iterable[str], column: str = "blob_hour") -> Column:
    """True for rows filed under the storage folders of the given days."""
    return in_folders((day_folder(d) + "/" for d in days), column)

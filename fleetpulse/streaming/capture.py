"""Continuous capture ingest: kept bodies written by storage hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetpulse.operators import capture as cap
from fleetpulse.sources.schemas import ENVELOPE_SCHEMA

INGEST_SCHEMA_COLUMNS = ["blob_hour", "hub_partition", "sequence_number", "body"]


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def read_envelope_stream(
    spark: SparkSession, source: str, schema: StructType = ENVELOPE_SCHEMA, max_files: int | None = None
) -> DataFrame:
    """Envelope Parquet files landing under ``source`` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def start_capture_ingest(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    terms: Sequence[str] = cap.DEFAULT_TERMS, max_files: int | None = None,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Keep identified senders' bodies that mention every term; write them by storage hour.

    The file sink and the checkpoint together make the output exactly-once:
    a restarted query skips files already processed and never commits a
    batch twice.
    """
    kept = cap.kept_envelopes(read_envelope_stream(spark, source, max_files=max_files), terms)
    writer = (
        kept.select(*INGEST_SCHEMA_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("blob_hour")
    )
    return _trigger(writer, available_now, interval).start(out)

"""Reading capture envelopes.

Capture files land in ``yyyy/MM/dd/HH`` folders per hub partition.  They can
be read from Avro as the hub writes them (:func:`read_capture_avro`) or from
a Parquet table of envelopes that already carries ``blob_hour`` and
``hub_partition`` (:func:`fleetpulse.sources.tables.capture_records`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.schemas import CAPTURE_AVRO_SCHEMA

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_capture_avro(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Avro capture files with the fixed envelope reader schema.

    Returns the envelope columns under the library's names plus
    ``blob_hour`` taken from the file's ``yyyy/MM/dd/HH`` folder.  Globs
    (``*``, ``{a,b}``) in ``paths`` select hours or dates.
    """
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            raw = (
                spark.read.format(fmt)
                .option("avroSchema", CAPTURE_AVRO_SCHEMA)
                .option("ignoreExtension", "true")
                .load(list(paths))
            )
            break
        except Exception as err:
            # The short name needs the Avro package deployed; the class name does not.
            last_error = err
    else:
        raise last_error
    path = F.col("_metadata.file_path")
    return raw.select(
        F.col("SequenceNumber").alias("sequence_number"),
        F.col("Offset").alias("offset"),
        F.col("EnqueuedTimeUtc").alias("enqueued_time_utc"),
        F.col("SystemProperties").alias("system_properties"),
        F.col("Properties").alias("properties"),
        F.col("Body").alias("body"),
        F.regexp_extract(path, r"/(\d+)/\d{4}/\d{2}/\d{2}/\d{2}/", 1).try_cast("int").alias("hub_partition"),
        F.regexp_extract(path, r"(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$", 1).alias("blob_hour"),
    )

"""Writers for job outputs.

Jobs write to folders given by the caller and return what they wrote read
back with a declared schema, so partition values such as ids and dates stay
text and timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Microsecond timestamps in JSON output (the default format keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_partition(
    df: DataFrame, root: str, column: str, value: str, fmt: str = "parquet", files: int | None = None
) -> str:
    """Replace one ``column=value`` partition folder of a table with ``df``.

    A run that yields no rows still replaces the folder, so no stale rows of
    an earlier run survive.  Other partitions are untouched.
    """
    path = f"{root.rstrip('/')}/{column}={value}"
    out = df.drop(column) if column in df.columns else df
    if files is not None:
        out = out.repartition(files)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    writer.save(path)
    return path


def write_dynamic(df: DataFrame, root: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``, keeping the others."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
    )
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    writer.save(root)


def read_back(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with its schema (partition columns declared as in ``schema``)."""
    reader = spark.read.schema(schema).format(fmt).option("basePath", root)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    return reader.load(root)

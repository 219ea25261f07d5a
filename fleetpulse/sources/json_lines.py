"""JSON lines message folders laid out by storage hour.

The capture ingest writes message bodies as JSON lines text, one folder per
storage hour.  Downstream jobs read chosen hours or days of those folders
with a declared schema (no inference pass), and take ``blob_hour`` from
each file's folder.  Two layouts are understood: plain ``yyyy/MM/dd/HH``
folders and the ingest's ``date=yyyy-MM-dd/hour=HH`` folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.sources.sinks import JSON_TIMESTAMP_FORMAT

PLAIN = "plain"
PARTITIONED = "partitioned"


def hour_paths(root: str, dates: Sequence[str], hours: Sequence[str] | None = None, layout: str = PLAIN) -> list[str]:
    """Folder paths (or globs) of the listed dates and hours; all hours when ``hours`` is None."""
    root = root.rstrip("/")
    out = []
    for d in dict.fromkeys(dates):
        y, m, dd = d.split("-")
        for h in (hours or ["*"]):
            hh = h if h == "*" else f"{int(h):02d}"
            if layout == PLAIN:
                out.append(f"{root}/{y}/{m}/{dd}/{hh}")
            else:
                out.append(f"{root}/date={d}/hour={hh}")
    return out


def blob_hour_of_path(path_col: str = "_metadata.file_path"):
    """'yyyy/MM/dd/HH' storage folder of a file path in either layout."""
    p = F.col(path_col)
    plain = F.regexp_extract(p, r"(\d{4}/\d{2}/\d{2}/\d{2})/[^/]*$", 1)
    part = F.regexp_extract(p, r"date=(\d{4})-(\d{2})-(\d{2})/hour=(\d{2})/", 0)
    from_part = F.concat_ws(
        "/",
        F.regexp_extract(p, r"date=(\d{4})-", 1),
        F.regexp_extract(p, r"date=\d{4}-(\d{2})-", 1),
        F.regexp_extract(p, r"date=\d{4}-\d{2}-(\d{2})", 1),
        F.regexp_extract(p, r"hour=(\d{2})", 1),
    )
    return F.when(part != "", from_part).otherwise(plain)


def read_json_messages(spark: SparkSession, paths: Sequence[str], schema: StructType) -> DataFrame:
    """Read JSON lines files under ``paths`` with ``schema`` plus their ``blob_hour``.

    Columns of ``schema`` named ``blob_hour`` are filled from the folder,
    not from the file contents.  Malformed lines give rows of NULLs.
    """
    fields = [f for f in schema.fields if f.name != "blob_hour"]
    body_schema = StructType(fields)
    df = (
        spark.read.schema(body_schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("recursiveFileLookup", "true")
        .json(list(paths))
    )
    out = df.select(*[F.col(f.name) for f in fields], blob_hour_of_path().alias("blob_hour"))
    return out.select(*[f.name for f in schema.fields])


def write_json(df: DataFrame, path: str, files: int | None = 4, mode: str = "overwrite") -> None:
    """Write JSON lines with microsecond timestamps into at most ``files`` files."""
    out = df.repartition(files) if files is not None else df
    out.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def append_json(df: DataFrame, path: str, files: int | None = 4) -> None:
    """Add JSON lines files to a folder, keeping what is there."""
    write_json(df, path, files, mode="append")

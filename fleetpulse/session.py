"""Session-level helpers shared by plans, jobs and streams.

Two conventions hold throughout the library:

* Event times are interpreted in UTC.  Entry points call :func:`use_utc` so
  that parsed timestamps and their calendar dates do not depend on the
  machine's zone.
* Jobs that need scratch space or lineage cuts use the folder named by
  ``spark.checkpoint.dir``, which every executor must be able to reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error where it is unset.

    There is no fallback: a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if not (configured or current):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    if not current:
        sc.setCheckpointDir(configured)
    return configured or current


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetpulse/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Cuts the lineage, so a lost executor costs only the tasks it was running,
    and gives the planner the table's true size for its choice of joins.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _matching(spark: SparkSession, pattern: str) -> list:
    """The status of every file or folder that matches a path pattern, in whatever file system it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return list(found) if found is not None else []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches a path pattern."""
    return bool(_matching(spark, pattern))


def folders_with_rows(spark: SparkSession, pattern: str) -> set[str]:
    """Paths of the folders matching a pattern that hold a file of rows, found in a single listing."""
    files = _matching(spark, f"{pattern}/part-*")
    return {f.getPath().getParent().toUri().getPath() for f in files if f.getLen()}

"""Gateway cohorts, kept as one-column DataFrames and never collected.

A cohort selects gateways either by the device types they host or by their
recent days without device reports.  Downstream jobs combine cohorts with
``intersect`` and pull the cohort's messages with a semi-join, which Spark
broadcasts when the cohort is small and splits with adaptive skew handling
when a gateway is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PREFIX = "OVN-"
DEFAULT_CAP = 5000


def device_type_cohort(device: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Distinct non-NULL gateways hosting a device whose id starts with ``prefix``.

    The prefix is literal, case-sensitive text (no pattern characters).
    """
    return (
        device.where(F.col("device_id").startswith(F.lit(prefix)) & F.col("em_id").isNotNull())
        .select("em_id")
        .distinct()
    )


def disconnected_cohort(streaks: DataFrame, since: str | None = None) -> DataFrame:
    """Distinct non-NULL gateways with an edge-only day on or after ``since``."""
    rows = streaks.where(F.col("em_id").isNotNull())
    if since is not None:
        rows = rows.where(F.col("eventdate") >= F.to_date(F.lit(since)))
    return rows.select("em_id").distinct()


def cohort_intersection(a: DataFrame, b: DataFrame) -> DataFrame:
    """Gateways present in both cohorts (exact text)."""
    return a.select("em_id").intersect(b.select("em_id"))


def cohort_capped(cohort: DataFrame, n: int = DEFAULT_CAP) -> DataFrame:
    """The ``n`` smallest ids of a cohort in code point order (a bounded batch)."""
    return cohort.select("em_id").orderBy("em_id").limit(n)


def cohort_messages(messages: DataFrame, cohort: DataFrame, key: str = "em_id") -> DataFrame:
    """All messages of the cohort's gateways, every column unchanged."""
    members = cohort.select(F.col("em_id").alias(key)) if key != "em_id" else cohort.select("em_id")
    return messages.join(members, on=key, how="left_semi").select(*messages.columns)


def watchlist_ids(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct ids of one hand-kept list, taken as exact text."""
    return (
        watchlist.where(F.col("list_name") == F.lit(list_name))
        .select("em_id")
        .where(F.col("em_id").isNotNull())
        .distinct()
    )


def keep_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Whole rows whose ``column`` equals one of ``values`` (exact text); an empty list keeps none."""
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(list(dict.fromkeys(values))))

"""Incremental loads and merges into stored heartbeat tables.

These jobs keep tables current without recomputing history:

* :func:`heartbeat_clean_load` de-duplicates raw heartbeats into a clean
  table partitioned by event date and quarantines unusable rows.  Copies are
  kept per storage hour, so hours can be loaded again while they still fill.
* :func:`presence_late_merge` folds rows filed under another day's folders
  into stored daily presence and mapping tables, rewriting only the
  affected days.
* :func:`outage_periods_incremental` and :func:`device_gateway_history` keep
  what their results need per event day, and work out again only the days
  that new heartbeats touch.

Merges read a stored partition and write it back; the stored or the merged
rows are first written to the shared checkpoint folder so the write never
reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fleetpulse.functions.time import (
    event_date_text,
    folder_date,
    is_valid_date_text,
    parse_instant,
    utc_date_text,
)
from fleetpulse.operators import heartbeats as hb
from fleetpulse.operators import outages, stays
from fleetpulse.session import checkpoint_root, exists, stored, use_utc, work_dir
from fleetpulse.sources import sinks, tables

CLEAN_SCHEMA = StructType(
    [
        StructField("message_type", StringType()),
        StructField("em_id", StringType()),
        StructField("device_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("event_time", TimestampType()),
        StructField("first_blob_hour", StringType()),
        StructField("copies", LongType()),
        StructField("eventdate", DateType()),
    ]
)
CLEAN_KEY = ["message_type", "em_id", "device_id", "timestamp"]
# Tasks that share the messages of one event date.
DATE_PARTS = 32
# The stored table also keeps how many copies of a message each storage hour holds.
HOUR_COPIES = ArrayType(
    StructType([StructField("blob_hour", StringType()), StructField("hour_copies", LongType())])
)
STORED_CLEAN_SCHEMA = StructType([*CLEAN_SCHEMA.fields[:-1], StructField("hours", HOUR_COPIES), CLEAN_SCHEMA.fields[-1]])


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else work_dir(spark, name)


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def arrival_day() -> Column:
    """Storage day of a heartbeat; rows without a storage hour share one."""
    return F.coalesce(folder_date("blob_hour"), F.lit("none"))


# ---------------------------------------------------------------- clean load


def quarantine_reason(t: str = "_t"):
    """Why a raw heartbeat row cannot be used, or NULL when it is clean."""
    return (
        F.when(~F.col("message_type").isin(hb.EDGE_HEARTBEAT, hb.DEVICE_HEARTBEAT), F.lit("message_type"))
        .when(F.col("em_id").isNull(), F.lit("em_id is NULL"))
        .when(F.col(t).isNull(), F.lit("timestamp does not parse"))
    )


def classify(raw: DataFrame) -> DataFrame:
    """Raw heartbeats with their parsed time ``_t`` and quarantine ``reason``."""
    return raw.withColumn("_t", parse_instant("timestamp")).withColumn("reason", quarantine_reason())


def clean_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw heartbeats into clean messages per storage hour and quarantined rows.

    Copies of a message share its time text, so rows are grouped first and
    each message's time is parsed once; messages whose time does not parse
    are not clean (their rows are in the quarantine).
    """
    bad = classify(raw).where(F.col("reason").isNotNull()).drop("_t")
    clean = (
        raw.where(F.col("message_type").isin(hb.EDGE_HEARTBEAT, hb.DEVICE_HEARTBEAT) & F.col("em_id").isNotNull())
        .groupBy(*CLEAN_KEY, "blob_hour")
        .agg(F.count(F.lit(1)).alias("hour_copies"))
        .withColumn("event_time", parse_instant("timestamp"))
        .where(F.col("event_time").isNotNull())
        .withColumn("eventdate", F.to_date(utc_date_text("event_time")))
        .select(*CLEAN_KEY, "event_time", "eventdate", "blob_hour", "hour_copies")
    )
    return clean, bad


def quarantine(bad: DataFrame, path: str) -> None:
    """Replace the quarantined rows of the storage hours in ``bad``, rewriting only their storage days."""
    bad = stored(bad.withColumn("day", arrival_day()), "unusable-beats")
    before = _read_or_empty(bad.sparkSession, path, bad.schema).join(
        bad.select("day").distinct(), on="day", how="left_semi"
    )
    hours = bad.select(F.col("blob_hour").alias("again")).distinct()
    kept = before.join(hours, F.col("blob_hour").eqNullSafe(F.col("again")), "left_anti")
    sinks.write_dynamic(stored(kept.unionByName(bad), "quarantine").hint("rebalance", "day"), path, ["day"])


def load_clean(raw: DataFrame, out: str) -> None:
    """Merge whole storage hours into the clean table and the quarantine.

    Storage hours only gain rows.  Each message keeps its number of copies
    per hour, and the larger number wins, so an hour can be loaded again, with
    or without new rows, and a load that was stopped can simply run again.
    Only event dates that the given hours touch are rewritten.
    """
    clean, bad = clean_messages(raw)
    quarantine(bad, f"{out}/quarantine")
    path, message = f"{out}/clean", [*CLEAN_KEY, "event_time", "eventdate"]
    loaded = exists(raw.sparkSession, path)
    if loaded:
        clean = stored(clean, "clean-messages")
        before = _read_or_empty(raw.sparkSession, path, STORED_CLEAN_SCHEMA).join(
            clean.select("eventdate").distinct(), on="eventdate", how="left_semi"
        )
        clean = stored(before.select(*message, F.inline("hours")), "stored-messages").unionByName(clean)
    # Dealt once, by date and message, for both the merge and the write.
    hours = clean.withColumn("_part", F.pmod(F.xxhash64(*CLEAN_KEY), F.lit(DATE_PARTS))).repartition("eventdate", "_part")
    if loaded:
        hours = hours.groupBy("_part", *message, "blob_hour").agg(F.max("hour_copies").alias("hour_copies"))
    merged = hours.groupBy("_part", *message).agg(
        F.min("blob_hour").alias("first_blob_hour"),
        F.sum("hour_copies").alias("copies"),
        F.collect_list(F.struct("blob_hour", "hour_copies")).alias("hours"),
    )
    sinks.write_dynamic(merged.drop("_part"), path, ["eventdate"])


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    """The clean table: one row per message."""
    return _read_or_empty(spark, f"{out}/clean", STORED_CLEAN_SCHEMA).select(
        *CLEAN_KEY, "event_time", "eventdate", "first_blob_hour", "copies"
    )


def heartbeat_clean_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load heartbeats into the clean table; returns the clean table read back."""
    use_utc(spark)
    out = _out(spark, out, "heartbeat_clean_load")
    load_clean(tables.heartbeats(spark, root), out)
    return read_clean(spark, out)


# ---------------------------------------------------------------- late merge

PRESENCE_SCHEMA = StructType(
    [
        StructField("em_id", StringType()),
        StructField("eventdate", StringType()),
        StructField("max_eventtime", StringType()),
        StructField("day", StringType()),
    ]
)
MAPPING_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("em_id", StringType()),
        StructField("eventdate", StringType()),
        StructField("max_eventtime", StringType()),
        StructField("day", StringType()),
    ]
)
PRESENCE_TABLES = {
    "edge_presence": (hb.EDGE_HEARTBEAT, ["em_id", "eventdate"], PRESENCE_SCHEMA),
    "device_mapping": (hb.DEVICE_HEARTBEAT, ["device_id", "em_id", "eventdate"], MAPPING_SCHEMA),
}
# Partition holding rows whose text event date is not a calendar date.
INVALID_DAY = "invalid"


def _storage_day(eventdate):
    """Partition value of an event date: the date itself, or one bucket for junk."""
    return F.when(is_valid_date_text(eventdate), eventdate).otherwise(F.lit(INVALID_DAY))


def _presence_rows(rows: DataFrame, message_type: str, keys: list[str]) -> DataFrame:
    return (
        rows.where(F.col("message_type") == message_type)
        .withColumn("eventdate", event_date_text("timestamp"))
        .groupBy(*keys)
        .agg(F.max("timestamp").alias("max_eventtime"))
        .withColumn("day", _storage_day(F.col("eventdate")))
    )


def store_own_day_presence(heartbeats: DataFrame, out: str) -> None:
    """Write per-day presence and mapping from each day's own folders (the daily job's output)."""
    own = heartbeats.where(event_date_text("timestamp") == folder_date("blob_hour"))
    for name, (mtype, keys, _) in PRESENCE_TABLES.items():
        (
            _presence_rows(own, mtype, keys)
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(f"{out}/{name}")
        )


def merge_late_rows(late: DataFrame, out: str) -> None:
    """Upsert late-filed rows into the stored tables, rewriting only affected days.

    A stored key keeps its row with ``max_eventtime`` raised; a new key is
    inserted.  Merging the same rows again changes nothing (max is idempotent).
    """
    spark = late.sparkSession
    checkpoint_root(spark)
    for name, (mtype, keys, schema) in PRESENCE_TABLES.items():
        path = f"{out}/{name}"
        incoming = _presence_rows(late, mtype, keys).persist(StorageLevel.MEMORY_AND_DISK)
        stored = _read_or_empty(spark, path, schema)
        days = incoming.select("day").distinct()
        merged = (
            stored.join(days, on="day", how="left_semi")
            .unionByName(incoming)
            .groupBy(*keys)
            .agg(F.max("max_eventtime").alias("max_eventtime"), F.first("day").alias("day"))
            .checkpoint()
        )
        (
            merged.hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(path)
        )
        incoming.unpersist()


def read_presence(spark: SparkSession, out: str) -> DataFrame:
    """Both stored tables stacked: ``table, em_id, device_id, eventdate, max_eventtime``."""
    edge = _read_or_empty(spark, f"{out}/edge_presence", PRESENCE_SCHEMA).select(
        F.lit("edge_presence").alias("table"), "em_id", F.lit(None).cast("string").alias("device_id"),
        "eventdate", "max_eventtime",
    )
    device = _read_or_empty(spark, f"{out}/device_mapping", MAPPING_SCHEMA).select(
        F.lit("device_mapping").alias("table"), "em_id", "device_id", "eventdate", "max_eventtime"
    )
    return edge.unionByName(device)


def presence_late_merge(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each day's own-folder presence, then merge every late-filed row into it."""
    use_utc(spark)
    out = _out(spark, out, "presence_late_merge")
    beats = tables.heartbeats(spark, root)
    store_own_day_presence(beats, out)
    late = beats.where(
        F.coalesce(event_date_text("timestamp") != folder_date("blob_hour"), F.lit(True))
    )
    merge_late_rows(late, out)
    return read_presence(spark, out)


# ---------------------------------------------------------------- merges by storage day

MERGED_SCHEMA = StructType(
    [
        StructField("arrived", StringType()),
        StructField("rows", LongType()),
        StructField("checksum", DecimalType(38, 0)),
        StructField("merge", LongType()),
    ]
)


def merge_new_days(heartbeats: DataFrame, out: str, merge: Callable[[DataFrame, str], None]) -> None:
    """Call ``merge`` once on all storage days that are new or have changed since they were merged into ``out``.

    A day has changed if its number of rows or the sum of their hashes has.
    """
    spark = heartbeats.sparkSession
    hashed = F.xxhash64("message_type", "em_id", "device_id", "timestamp").cast("decimal(20,0)")
    now = heartbeats.groupBy(arrival_day().alias("arrived")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(hashed).cast("decimal(38,0)").alias("checksum")
    )
    ledger = _read_or_empty(spark, f"{out}/merged", MERGED_SCHEMA)
    merged = ledger.groupBy("arrived").agg(F.max_by(F.struct("rows", "checksum"), "merge").alias("newest"))
    changed = now.join(merged.select("arrived", "newest.*"), on=["arrived", "rows", "checksum"], how="left_anti").collect()
    if not changed:
        return
    days = [r.arrived for r in changed]
    filed = F.col("blob_hour").isNull() if "none" in days else F.lit(False)
    merge(heartbeats.where(tables.in_folders(map(tables.day_folder, days)) | filed), out)
    number = (ledger.agg(F.max("merge")).first()[0] or 0) + 1
    entries = [(*r, number) for r in changed]
    spark.createDataFrame(entries, MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/merged")


def _replace(rows: DataFrame, path: str, keys: list[str], replaced: DataFrame) -> None:
    """Write the partitions of ``rows``, and empty those in ``replaced`` that no longer have any.

    An emptied partition holds one row of nulls, which :func:`_read_rows` skips.
    """
    emptied = replaced.join(rows.select(*keys).distinct(), keys, "left_anti")
    sinks.write_dynamic(rows.unionByName(emptied, allowMissingColumns=True).hint("rebalance", *keys), path, keys)


def _read_rows(spark: SparkSession, path: str, schema: StructType, filled: str) -> DataFrame:
    """Rows of a table written by :func:`_replace`; ``filled`` is a column that is null in emptied partitions only."""
    return _read_or_empty(spark, path, schema).where(F.col(filled).isNotNull())


def _replace_arrived(beats: DataFrame, messages: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Replace the beats of the storage days in ``messages``; returns every event ``day`` that had or has some."""
    if not exists(messages.sparkSession, path):
        sinks.write_dynamic(beats.hint("rebalance", "day", "arrived"), path, ["day", "arrived"])
        return stored(_read_or_empty(messages.sparkSession, path, schema).select("day").distinct(), "event-days")
    beats = stored(beats, "arrived-beats")
    arrived = messages.select(arrival_day().alias("arrived")).distinct()
    held = _read_or_empty(messages.sparkSession, path, schema).select("day", "arrived").distinct()
    before = stored(held.join(arrived, "arrived", "left_semi"), "replaced-days")
    _replace(beats, path, ["day", "arrived"], before)
    return stored(beats.select("day").union(before.select("day")).distinct(), "event-days")


# ---------------------------------------------------------------- incremental outages

GATEWAY_FIELDS = [StructField("_gk", StringType()), StructField("_gn", BooleanType())]
BEAT = StructType([StructField("t", TimestampType()), StructField("type", StringType())])
# Distinct beats by event day and by the storage day that they arrived in.
BEATS_SCHEMA = StructType(
    [
        *GATEWAY_FIELDS,
        StructField("message_type", StringType()),
        StructField("t", TimestampType()),
        StructField("_bucket", LongType()),
        StructField("_n", LongType()),
        StructField("day", StringType()),
        StructField("arrived", StringType()),
    ]
)
SPANS_SCHEMA = StructType(
    [
        *GATEWAY_FIELDS,
        StructField("message_type", StringType()),
        StructField("_bucket", LongType()),
        StructField("first_t", TimestampType()),
        StructField("last_t", TimestampType()),
        StructField("day", StringType()),
    ]
)
POINTS_SCHEMA = StructType(
    [
        *GATEWAY_FIELDS,
        StructField("_type", StringType()),
        StructField("at", TimestampType()),
        StructField("_copies", LongType()),
        StructField("near_own", TimestampType()),
        StructField("near_any", BEAT),
        StructField("day", StringType()),
    ]
)


def merge_outages(messages: DataFrame, out: str, threshold: int = outages.OUTAGE_SECONDS) -> None:
    """Merge whole storage days of heartbeats into the stored outage tables.

    A storage day replaces its own beats.  Then the event days that it
    touches are summarised again from all beats of those days; other days
    are not read, so the cost does not grow with the history.  Days may
    come in any order and again.
    """
    spark = messages.sparkSession
    timed = outages.timed_messages(messages, threshold, also={"arrived": arrival_day()})
    beats = (
        timed.groupBy("_gk", "_gn", "message_type", "t", "_bucket", "arrived")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("day", utc_date_text("t"))
    )
    beats = beats.where(F.col("day").isNotNull())
    dates = _replace_arrived(beats, messages, f"{out}/beats", BEATS_SCHEMA)
    days = [r.day for r in dates.collect()]
    if not days:
        return
    touched = _read_rows(spark, f"{out}/beats", BEATS_SCHEMA, "t").where(F.col("day").isin(days))
    spans = stored(outages.series_spans(touched, "day"), "spans")
    _replace(spans, f"{out}/spans", ["day"], dates)
    points = stored(outages.outage_points(spans, threshold, open_ends=True), "points")
    _replace(outages.inspect_points(touched, points, "day"), f"{out}/points", ["day"], dates)


def read_outages(spark: SparkSession, out: str, threshold: int = outages.OUTAGE_SECONDS) -> DataFrame:
    """The current outage periods, from the stored summaries of all days."""
    spans = _read_rows(spark, f"{out}/spans", SPANS_SCHEMA, "first_t")
    inspected = _read_rows(spark, f"{out}/points", POINTS_SCHEMA, "at")
    return outages.periods_at_points(outages.outage_points(spans, threshold), inspected, threshold)


def outage_periods_incremental(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the stored outage tables up to date with the heartbeats; returns the current periods."""
    use_utc(spark)
    out = _out(spark, out, "outage_periods_incremental")
    merge_new_days(tables.heartbeats(spark, root), out, merge_outages)
    return read_outages(spark, out)


# ---------------------------------------------------------------- device history

DEVICE_BEATS_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("gateway", StringType()),
        StructField("valid_from", TimestampType()),
        StructField("last_beat", TimestampType()),
        StructField("day", StringType()),
        StructField("arrived", StringType()),
    ]
)
STAYS_SCHEMA = StructType(DEVICE_BEATS_SCHEMA.fields[:-1])


def merge_device_stays(messages: DataFrame, out: str) -> None:
    """Merge whole storage days of heartbeats into the stored daily stays.

    A storage day replaces its own beats, then the stays of the event days
    that it touches are found again.  Days may come in any order and again.
    """
    beats = stays.device_beats(messages, also={"arrived": arrival_day()}).withColumn("day", utc_date_text("valid_from"))
    dates = _replace_arrived(beats, messages, f"{out}/beats", DEVICE_BEATS_SCHEMA)
    days = [r.day for r in dates.collect()]
    if days:
        held = _read_rows(messages.sparkSession, f"{out}/beats", DEVICE_BEATS_SCHEMA, "valid_from")
        touched = held.where(F.col("day").isin(days)).drop("arrived").distinct()
        _replace(stays.daily_stays(touched), f"{out}/stays", ["day"], dates)


def read_gateway_history(spark: SparkSession, out: str) -> DataFrame:
    """The current history of all devices, from the stored stays of all days."""
    return stays.gateway_history(_read_rows(spark, f"{out}/stays", STAYS_SCHEMA, "valid_from"))


def device_gateway_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the history of devices at gateways up to date with the heartbeats; returns the current history."""
    use_utc(spark)
    out = _out(spark, out, "device_gateway_history")
    merge_new_days(tables.heartbeats(spark, root), out, merge_device_stays)
    return read_gateway_history(spark, out)

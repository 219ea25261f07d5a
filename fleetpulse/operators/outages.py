"""Days without device reports, their streaks, and outage periods.

``edge_only_days`` and ``disconnect_streaks`` work on daily presence tables
(one row per gateway-day), so they are small and evenly spread.

``heartbeat_gaps`` annotates every message with the previous message of its
series (gateway and message type) and of its gateway.  A plain window over a
gateway would sort its whole history in one task; one busy gateway can hold
a large share of all rows, so the work is split by time instead:

1. rows are windowed per gateway and *time bucket* (an hour by default), which
   bounds the size of any one window partition;
2. a carry-in table with one row per gateway-bucket, built from a
   partial-aggregated per (gateway, type, bucket) summary, supplies what lies
   outside the bucket: the gateway's last message before it, each series'
   last beat before it, the series' first and last beat and the gateway's
   last beat overall;
3. rows and carry-in join on (gateway, bucket), which is also the window's
   partitioning, so the raw rows shuffle once.

``disconnect_periods`` needs only the few beats that border a long silence.
A summary with the first and last beat of each series and time bucket finds
them, and one aggregate over the messages of their buckets adds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import (
    event_date_text,
    event_hour_text,
    is_valid_date_text,
    parse_instant,
    utc_date_text,
)
from fleetpulse.session import stored

# Silences longer than eight hours are outages.
OUTAGE_SECONDS = 28800
# A streak of eight or more edge-only days is reported as 8.
STREAK_CAP = 8
# Default width of the time buckets that split a gateway's history.
GAP_BUCKET_SECONDS = 3600


def edge_only_days(presence: DataFrame, mapping: DataFrame) -> DataFrame:
    """Gateway-days with gateway beats and no device beats: ``em_id, eventdate``.

    ``presence`` has one row per (em_id, eventdate); ``mapping`` any rows with
    (em_id, eventdate).  Matching is plain equality, so a NULL gateway never
    matches and its days always stay.
    """
    devices = mapping.select("em_id", "eventdate").distinct()
    return presence.select("em_id", "eventdate").join(
        devices, on=["em_id", "eventdate"], how="left_anti"
    )


def disconnect_streaks(edge_only: DataFrame, cap: int = STREAK_CAP) -> DataFrame:
    """Consecutive edge-only days ending on each edge-only day, capped.

    Gaps and islands: within a gateway, days of one run share
    ``date - row_number``; the position within that island is the streak.
    Output ``em_id, eventdate (date), running_days (int)``.
    """
    days = (
        edge_only.where(is_valid_date_text("eventdate"))
        .select("em_id", F.to_date("eventdate", "yyyy-MM-dd").alias("eventdate"))
        .distinct()
    )
    by_gateway = Window.partitionBy("em_id").orderBy("eventdate")
    islands = days.withColumn(
        "_island", F.date_sub("eventdate", F.row_number().over(by_gateway))
    )
    in_island = Window.partitionBy("em_id", "_island").orderBy("eventdate")
    return islands.select(
        "em_id",
        "eventdate",
        F.least(F.lit(cap), F.row_number().over(in_island)).cast("int").alias("running_days"),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, floored (exact integer arithmetic)."""
    micros = F.unix_micros(ts)
    # The numerator is an exact multiple of 10^6, so the division is exact.
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


# A (gateway, bucket) with more distinct messages than this is split evenly in time.
HOT_BUCKET_ROWS = 2_000_000
# Upper bound on the parts of one split bucket (bucket ids leave room for them).
SUB_BUCKETS = 1 << 20
# Bucket of messages whose time does not parse.
NO_TIME = -(2**62)
# Copies of one message that are numbered at a time.
COPY_BLOCK = 10_000


def bucketed_messages(
    messages: DataFrame,
    key: str = "em_id",
    bucket_seconds: int = GAP_BUCKET_SECONDS,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Parsed messages, each assigned to a (gateway, time bucket).

    A (gateway, bucket) holding more than ``hot_rows`` rows is split into
    equal time slices.  The hot list comes from a partially aggregated count
    and has at most (rows / ``hot_rows``) entries, which bounds its broadcast.
    """
    t = parse_instant("timestamp")
    parsed = (
        messages.select("message_type", key, F.col("timestamp").alias("_text"), t.alias("t"))
        .where(F.col("t").isNotNull())
        # Null-safe gateway key usable in equi-joins and partitioning.
        .withColumn("_gk", F.coalesce(F.col(key), F.lit("")))
        .withColumn("_gn", F.col(key).isNull())
        .withColumn("_sec", epoch_seconds(F.col("t")))
        .withColumn("_hour", F.floor(F.col("_sec") / F.lit(bucket_seconds)).cast("long"))
    )
    hot = (
        parsed.groupBy("_gk", "_gn", "_hour")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_rows)
        .select(
            "_gk", "_gn", "_hour",
            F.least(F.ceil(F.col("_n") / F.lit(hot_rows)), F.lit(SUB_BUCKETS)).cast("long").alias("_parts"),
        )
    )
    split = parsed.join(F.broadcast(hot), on=["_gk", "_gn", "_hour"], how="left")
    offset = F.col("_sec") - F.col("_hour") * F.lit(bucket_seconds)
    part = F.coalesce(F.floor(offset * F.col("_parts") / F.lit(bucket_seconds)), F.lit(0)).cast("long")
    return split.withColumn("_bucket", F.col("_hour") * F.lit(SUB_BUCKETS) + part).drop("_hour", "_parts", "_sec")


def collapse_copies(rows: DataFrame, key: str = "em_id") -> DataFrame:
    """One row per distinct message with its number of exact copies.

    Copies share gateway, type, time and time text; they collapse with
    map-side partial aggregation, so a flood of copies never reaches one task.
    """
    return rows.groupBy("_gk", "_gn", "_bucket", key, "message_type", "t", "_text").agg(
        F.count(F.lit(1)).alias("_copies")
    )


def annotate_distinct(rows: DataFrame, key: str = "em_id") -> DataFrame:
    """Gap annotations of distinct messages (see :func:`heartbeat_gaps`), with ``_copies``.

    ``rows`` are :func:`bucketed_messages`.  The carry-in summary is a
    partial aggregate of the rows themselves; the distinct messages feed
    only the windows.
    """
    gw = ["_gk", "_gn"]
    distinct = collapse_copies(rows, key)
    # Per (gateway, type, bucket) bounds, partially aggregated before shuffling.
    summary = rows.groupBy(*gw, "message_type", "_bucket").agg(
        F.min("t").alias("_min_t"), F.max("t").alias("_max_t")
    )
    series = Window.partitionBy(*gw, "message_type")
    gateway = Window.partitionBy(*gw)
    before_bucket = (
        Window.partitionBy(*gw)
        .orderBy("_bucket")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    summary = summary.select(
        *gw,
        "message_type",
        "_bucket",
        F.lag("_max_t").over(series.orderBy("_bucket")).alias("_series_prev"),
        F.min("_min_t").over(series).alias("_series_first"),
        F.max("_max_t").over(series).alias("_series_last"),
        F.max("_max_t").over(gateway).alias("_gw_last"),
        F.max(F.struct(F.col("_max_t").alias("t"), F.col("message_type").alias("type")))
        .over(before_bucket)
        .alias("_gw_prev"),
    )
    carry = summary.groupBy(*gw, "_bucket").agg(
        F.first("_gw_prev").alias("_gw_prev"),
        F.first("_gw_last").alias("_gw_last"),
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    F.struct("message_type").alias("k"),
                    F.struct("_series_prev", "_series_first", "_series_last").alias("v"),
                )
            )
        ).alias("_series"),
    )

    # The join must keep the messages partitioned by (gateway, bucket) so the
    # windows below need no further exchange and no task holds a whole
    # gateway; a broadcast of either side would hand the rows the other
    # side's partitioning, so a sort-merge join is requested.
    joined = distinct.join(carry.hint("shuffle_merge"), on=[*gw, "_bucket"], how="inner")
    # Distinct messages of one instant and type differ only in their time
    # text; ordering by it makes both windows break ties the same way.
    in_gateway = Window.partitionBy(*gw, "_bucket").orderBy("t", "message_type", "_text")
    in_series = Window.partitionBy(*gw, "_bucket", "message_type").orderBy("t", "_text")
    own = F.element_at(F.col("_series"), F.struct("message_type"))
    annotated = joined.select(
        "message_type",
        key,
        "t",
        "_text",
        "_copies",
        F.lag("t").over(in_gateway).alias("_gw_lag_t"),
        F.lag("message_type").over(in_gateway).alias("_gw_lag_type"),
        F.lag("t").over(in_series).alias("_se_lag_t"),
        "_gw_prev",
        "_gw_last",
        own.alias("_own"),
    )
    prev_gw_t = F.coalesce(F.col("_gw_lag_t"), F.col("_gw_prev.t"))
    return annotated.select(
        "message_type",
        key,
        F.col("t").alias("timestamp"),
        event_date_text("_text").alias("eventdate"),
        event_hour_text("_text").alias("eventhour"),
        F.coalesce(F.col("_se_lag_t"), F.col("_own._series_prev")).alias("lag_timestamp"),
        F.when(F.col("_gw_lag_t").isNull(), F.col("_gw_prev.type"))
        .otherwise(F.col("_gw_lag_type"))
        .alias("lag_message_type"),
        F.col("_own._series_last").alias("latest_selfhb_timestamp"),
        F.col("_gw_last").alias("latest_timestamp"),
        F.col("_own._series_first").alias("earliest_selfhb_timestamp"),
        prev_gw_t.alias("_prev_gw_t"),
        "_copies",
    ).select(
        *_columns(key)[:10],
        (epoch_seconds(F.col("timestamp")) - epoch_seconds(F.col("lag_timestamp"))).alias("self_hb_diff"),
        (epoch_seconds(F.col("timestamp")) - epoch_seconds(F.col("_prev_gw_t"))).alias("any_hb_diff"),
        (
            epoch_seconds(F.col("latest_timestamp")) - epoch_seconds(F.col("latest_selfhb_timestamp"))
        ).alias("disconnect_hb_diff"),
        "_copies",
    )


GAP_COLUMNS = [
    "message_type", "em_id", "timestamp", "eventdate", "eventhour", "lag_timestamp", "lag_message_type",
    "latest_selfhb_timestamp", "latest_timestamp", "earliest_selfhb_timestamp",
    "self_hb_diff", "any_hb_diff", "disconnect_hb_diff",
]


def _columns(key: str) -> list[str]:
    return [key if c == "em_id" else c for c in GAP_COLUMNS]


def expand_copies(annotated: DataFrame, only: Column | None = None) -> DataFrame:
    """One row per original message: the first copy as annotated, later copies right after it.

    Copy k > 1 follows copy k - 1 at the same instant, so its previous beat
    is that copy: both gaps are 0.  ``only`` restricts which later copies
    are produced (all by default).  Copies are numbered in blocks, so no
    array grows with the number of copies.
    """
    copies = F.col("_copies") if only is None else F.when(only, F.col("_copies")).otherwise(F.lit(1))
    size = F.lit(COPY_BLOCK).cast("long")
    last_block = F.floor((copies - 1) / size).cast("long")
    rows = annotated.withColumn("_copies", copies.cast("long")).withColumn(
        "_block", F.explode(F.sequence(F.lit(0).cast("long"), last_block))
    )
    numbers = F.sequence(F.col("_block") * size + 1, F.least(F.col("_copies"), (F.col("_block") + 1) * size))
    rows = rows.withColumn("_copy", F.explode(numbers))
    later = F.col("_copy") > 1
    zero = F.lit(0).cast("long")
    replaced = {
        "lag_timestamp": F.when(later, F.col("timestamp")).otherwise(F.col("lag_timestamp")),
        "lag_message_type": F.when(later, F.col("message_type")).otherwise(F.col("lag_message_type")),
        "self_hb_diff": F.when(later, zero).otherwise(F.col("self_hb_diff")),
        "any_hb_diff": F.when(later, zero).otherwise(F.col("any_hb_diff")),
    }
    return rows.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in annotated.columns if c != "_copies"]
    )


def heartbeat_gaps(
    messages: DataFrame,
    key: str = "em_id",
    bucket_seconds: int = GAP_BUCKET_SECONDS,
    hot_rows: int = HOT_BUCKET_ROWS,
) -> DataFrame:
    """Annotate every message with its previous beats, series bounds and gaps.

    Input columns ``message_type``, ``key`` and ``timestamp`` (text).  Rows
    whose time does not parse are dropped; a NULL key is one gateway.  A
    series is one gateway and message type; a gateway's rows are ordered by
    time, then message type.  Output (``key`` keeps its name):
    ``message_type, key, timestamp, eventdate, eventhour, lag_timestamp,
    lag_message_type, latest_selfhb_timestamp, latest_timestamp,
    earliest_selfhb_timestamp, self_hb_diff, any_hb_diff, disconnect_hb_diff``.
    """
    rows = bucketed_messages(messages, key, bucket_seconds, hot_rows)
    return expand_copies(annotate_distinct(rows, key))


PERIOD_COLUMNS = [
    "message_type",
    "em_id",
    "to_timestamp",
    "from_timestamp",
    "eventdate",
    "prior_message_type",
    "earliest_selfhb_timestamp",
    "latest_timestamp",
    "latest_selfhb_timestamp",
    "self_hb_diff",
    "any_hb_diff",
    "disconnect_hb_diff",
]


def periods_from_gaps(gaps: DataFrame, threshold: int = OUTAGE_SECONDS, key: str = "em_id") -> DataFrame:
    """Outage periods from :func:`heartbeat_gaps` rows.

    A row is kept when its series gap or gateway gap exceeds ``threshold``,
    or when it is a *tail*: the series' last beat, followed by more than
    ``threshold`` seconds of other traffic from the gateway.  A tail whose own
    gap is below the threshold is *trailing* and describes the silence after
    it; every other kept row describes the silence before it.
    """
    T = F.lit(threshold)
    self_diff = F.col("self_hb_diff")
    tail = (F.col("timestamp") == F.col("latest_selfhb_timestamp")) & (
        F.col("disconnect_hb_diff") > T
    )
    keep = (
        F.coalesce(self_diff > T, F.lit(False))
        | F.coalesce(F.col("any_hb_diff") > T, F.lit(False))
        | F.coalesce(tail, F.lit(False))
    )
    trailing = F.coalesce(tail & (self_diff < T), F.lit(False))
    from_ts = F.when(trailing, F.col("timestamp")).otherwise(F.col("lag_timestamp"))
    return gaps.where(keep).select(
        "message_type",
        key,
        F.when(trailing, F.col("latest_timestamp")).otherwise(F.col("timestamp")).alias("to_timestamp"),
        from_ts.alias("from_timestamp"),
        utc_date_text(from_ts).alias("eventdate"),
        F.col("lag_message_type").alias("prior_message_type"),
        "earliest_selfhb_timestamp",
        "latest_timestamp",
        "latest_selfhb_timestamp",
        F.when(trailing, F.col("disconnect_hb_diff")).otherwise(self_diff).alias("self_hb_diff"),
        "any_hb_diff",
        "disconnect_hb_diff",
    )


def span_seconds(threshold: int) -> int:
    """Width of the time buckets for outage search: the longest part of an hour within the threshold.

    Two beats in one bucket are then never further apart than the threshold.
    """
    return next(s for s in range(max(1, min(threshold, GAP_BUCKET_SECONDS)), 0, -1) if GAP_BUCKET_SECONDS % s == 0)


def timed_messages(
    messages: DataFrame, threshold: int = OUTAGE_SECONDS, key: str = "em_id", also: dict[str, Column] | None = None
) -> DataFrame:
    """Gateway (``_gk``, ``_gn``), type, time ``t`` and bucket of each message; ``_n`` is 1.

    Messages whose time does not parse share a bucket that no point lies in;
    a filter on ``t`` here would parse every time twice.  ``also`` names
    further columns to carry along.
    """
    bucket = F.floor(epoch_seconds(F.col("t")) / F.lit(span_seconds(threshold))).cast("long")
    return (
        messages.select(
            F.coalesce(F.col(key), F.lit("")).alias("_gk"),
            F.col(key).isNull().alias("_gn"),
            "message_type",
            parse_instant("timestamp").alias("t"),
            F.lit(1).cast("long").alias("_n"),
            *[c.alias(name) for name, c in (also or {}).items()],
        )
        .withColumn("_bucket", F.coalesce(bucket, F.lit(NO_TIME)))
    )


def series_spans(timed: DataFrame, *also: str) -> DataFrame:
    """First and last beat of every series in every bucket (aggregated before it is shuffled)."""
    spans = timed.groupBy("_gk", "_gn", "message_type", "_bucket", *also).agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t")
    )
    return spans.where(F.col("first_t").isNotNull())


def outage_points(spans: DataFrame, threshold: int = OUTAGE_SECONDS, open_ends: bool = False) -> DataFrame:
    """The beats (``at``) that may border an outage, from :func:`series_spans` alone.

    These are the first beat of a series in a bucket after a long silence of
    the series or the gateway, and the last beat of a series that its gateway
    outlives.  With ``open_ends`` the spans are part of a longer history: what
    lies outside is unknown, so beats at their ends count as well.
    """
    gateway = Window.partitionBy("_gk", "_gn")
    series = Window.partitionBy("_gk", "_gn", "message_type")
    before = gateway.orderBy("_bucket").rangeBetween(Window.unboundedPreceding, -1)
    known = spans.select(
        "_gk", "_gn", "message_type", "_bucket", "first_t", "last_t",
        F.lag("last_t").over(series.orderBy("_bucket")).alias("prev_own"),
        F.max(F.struct(F.col("last_t").alias("t"), F.col("message_type").alias("type"))).over(before).alias("prev_any"),
        F.min("first_t").over(series).alias("series_first"),
        F.max("last_t").over(series).alias("series_last"),
        F.max("last_t").over(gateway).alias("gateway_last"),
    )

    def silent(since: Column, until: Column) -> Column:
        return F.coalesce(epoch_seconds(until) - epoch_seconds(since) > F.lit(threshold), F.lit(open_ends))

    head = silent(F.col("prev_own"), F.col("first_t")) | silent(F.col("prev_any.t"), F.col("first_t"))
    outlived = F.lit(open_ends) | silent(F.col("last_t"), F.col("gateway_last"))
    tail = (F.col("last_t") == F.col("series_last")) & outlived
    points = F.array(F.when(head, F.col("first_t")), F.when(tail, F.col("last_t")))
    return known.withColumn("at", F.explode(F.array_distinct(F.array_compact(points)))).drop("first_t", "last_t")


def inspect_points(timed: DataFrame, points: DataFrame, *also: str) -> DataFrame:
    """Copies of each point and the beats before it in its bucket (``near_own``, ``near_any``).

    Only messages in the buckets of points pass the join, and they are
    aggregated at once: no gateway's messages are sorted in one task.
    """
    here = points.select("_gk", "_gn", "_bucket", F.col("message_type").alias("_type"), "at")
    beat = F.struct(F.col("t").alias("t"), F.col("message_type").alias("type"))
    point = F.struct(F.col("at").alias("t"), F.col("_type").alias("type"))
    own = F.col("message_type").eqNullSafe(F.col("_type"))
    return (
        timed.join(here, on=["_gk", "_gn", "_bucket"])
        .groupBy("_gk", "_gn", "_type", "at", *also)
        .agg(
            F.sum(F.when(own & (F.col("t") == F.col("at")), F.col("_n"))).alias("_copies"),
            F.max(F.when(own & (F.col("t") < F.col("at")), F.col("t"))).alias("near_own"),
            F.max(F.when(beat < point, beat)).alias("near_any"),
        )
    )


def periods_at_points(
    points: DataFrame, inspected: DataFrame, threshold: int = OUTAGE_SECONDS, key: str = "em_id"
) -> DataFrame:
    """Outage periods from :func:`outage_points` of a whole history and what was found at them."""
    p, i = points.alias("p"), inspected.alias("i")
    same = (
        (F.col("p._gk") == F.col("i._gk")) & (F.col("p._gn") == F.col("i._gn")) & (F.col("p.at") == F.col("i.at"))
        & F.col("p.message_type").eqNullSafe(F.col("i._type"))
    )
    before = F.coalesce("near_any", "prev_any")
    seconds = lambda since, until: epoch_seconds(until) - epoch_seconds(since)
    rows = p.join(i, same).select(
        "message_type",
        F.when(~F.col("p._gn"), F.col("p._gk")).alias(key),
        F.col("p.at").alias("timestamp"),
        F.coalesce("near_own", "prev_own").alias("lag_timestamp"),
        before["type"].alias("lag_message_type"),
        F.col("series_last").alias("latest_selfhb_timestamp"),
        F.col("gateway_last").alias("latest_timestamp"),
        F.col("series_first").alias("earliest_selfhb_timestamp"),
        seconds(F.coalesce("near_own", "prev_own"), F.col("p.at")).alias("self_hb_diff"),
        seconds(before["t"], F.col("p.at")).alias("any_hb_diff"),
        seconds(F.col("series_last"), F.col("gateway_last")).alias("disconnect_hb_diff"),
        "_copies",
    )
    tails = (F.col("timestamp") == F.col("latest_selfhb_timestamp")) & (F.col("disconnect_hb_diff") > F.lit(threshold))
    return periods_from_gaps(expand_copies(rows, only=tails), threshold, key)


def disconnect_periods(messages: DataFrame, threshold: int = OUTAGE_SECONDS, key: str = "em_id") -> DataFrame:
    """Silences longer than ``threshold`` seconds in each gateway's series.

    A summary of each series by time bucket shows which beats can border an
    outage; the messages are read once more for what lies around those only.
    The points are written first, so that the join knows their true size.
    """
    timed = timed_messages(messages, threshold, key)
    points = stored(outage_points(series_spans(timed), threshold), "outage-points")
    return periods_at_points(points, inspect_points(timed, points), threshold, key)


def outage_seconds_daily(periods: DataFrame) -> DataFrame:
    """Per gateway, message type and start date: count, total and longest outage."""
    return periods.groupBy("em_id", "message_type", "eventdate").agg(
        F.count(F.lit(1)).alias("periods"),
        F.coalesce(F.sum("self_hb_diff"), F.lit(0)).cast("long").alias("outage_seconds"),
        F.max("self_hb_diff").alias("longest_seconds"),
    )


def gateway_outage_summary(periods: DataFrame, threshold: int = OUTAGE_SECONDS) -> DataFrame:
    """Per gateway and month, outages of the gateway's own heartbeat series.

    ``month`` is 'yyyy-MM' of the period start; outage_seconds totals and
    longest_seconds is the longest of the period lengths.  Periods that
    repeated beats give several times count once, and periods of other
    traffic, in which the gateway's own series has no long gap, do not count.
    """
    return (
        periods.where((F.col("message_type") == F.lit("edge_heartbeat")) & (F.col("self_hb_diff") > threshold))
        .select("em_id", "eventdate", "from_timestamp", "to_timestamp", "self_hb_diff")
        .distinct()
        .withColumn("month", F.substring("eventdate", 1, 7))
        .groupBy("em_id", "month")
        .agg(
            F.count(F.lit(1)).alias("outages"),
            F.coalesce(F.sum("self_hb_diff"), F.lit(0)).cast("long").alias("outage_seconds"),
            F.max("self_hb_diff").alias("longest_seconds"),
        )
    )


def gateway_silences(messages: DataFrame, threshold: int = OUTAGE_SECONDS) -> DataFrame:
    """Silences of more than ``threshold`` seconds between successive beats of a gateway itself.

    Beats of one time bucket are never further apart than the threshold, so
    the first and last beat of each bucket are enough.
    """
    own = messages.where((F.col("message_type") == F.lit("edge_heartbeat")) & F.col("em_id").isNotNull())
    before = F.lag("last_t").over(Window.partitionBy("_gk").orderBy("_bucket"))
    length = epoch_seconds(F.col("silent_to")) - epoch_seconds(F.col("silent_from"))
    return (
        series_spans(timed_messages(own, threshold))
        .select(F.col("_gk").alias("em_id"), before.alias("silent_from"), F.col("first_t").alias("silent_to"))
        .withColumn("silent_seconds", length)
        .where(F.col("silent_seconds") > threshold)
    )

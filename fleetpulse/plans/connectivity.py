"""Connectivity queries over the heartbeats table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.time import clock_is_set
from fleetpulse.operators import cohorts, fleet, graph, heartbeats as hb, incidents, outages
from fleetpulse.session import stored, use_utc, work_dir
from fleetpulse.sources import tables


def _beats(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.heartbeats(spark, root)


def edge_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Gateway heartbeats with their gateway id and event time text."""
    return hb.edge_heartbeats(_beats(spark, root))


def device_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Device heartbeats with device id, gateway id and event time text."""
    return hb.device_heartbeats(_beats(spark, root))


def edge_irregular_hours(spark: SparkSession, root: str) -> DataFrame:
    """Gateway-hours with 2 to 18 beats."""
    return hb.edge_irregular_hours(_beats(spark, root))


def device_irregular_hours(spark: SparkSession, root: str) -> DataFrame:
    """Device-hours with 2 to 18 beats."""
    return hb.device_irregular_hours(_beats(spark, root))


def edge_daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """Days each gateway beat, with its latest beat time that day."""
    return hb.edge_daily_presence(hb.edge_heartbeats(_beats(spark, root)))


def device_gateway_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Each device's gateways per day, with the latest beat time."""
    return hb.device_gateway_mapping(hb.device_heartbeats(_beats(spark, root)))


def edge_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Irregular gateway-hours by beat count per day."""
    return hb.edge_count_histogram(hb.edge_irregular_hours(_beats(spark, root)))


def device_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Irregular device-hours by beat count per day."""
    return hb.device_count_histogram(hb.device_irregular_hours(_beats(spark, root)))


def devices_on_many_gateways(spark: SparkSession, root: str) -> DataFrame:
    """Devices that reported through more than one gateway."""
    return hb.devices_on_many_gateways(hb.device_heartbeats(_beats(spark, root)))


def gateways_with_many_devices(spark: SparkSession, root: str) -> DataFrame:
    """Gateways that relayed more than one device."""
    return hb.gateways_with_many_devices(hb.device_heartbeats(_beats(spark, root)))


def edge_fleet_average(spark: SparkSession, root: str) -> DataFrame:
    """Irregular gateway-hours beside the mean count of that hour."""
    return hb.edge_fleet_average(hb.edge_irregular_hours(_beats(spark, root)))


def _edge_only(beats: DataFrame) -> DataFrame:
    presence = hb.edge_daily_presence(hb.edge_heartbeats(beats))
    mapping = hb.device_gateway_mapping(hb.device_heartbeats(beats))
    return outages.edge_only_days(presence, mapping)


def edge_only_days(spark: SparkSession, root: str) -> DataFrame:
    """Gateway-days with gateway beats and no device beats."""
    return _edge_only(_beats(spark, root))


def disconnect_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive edge-only days, capped at eight."""
    return outages.disconnect_streaks(_edge_only(_beats(spark, root)))


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every heartbeat with its previous beats, series bounds and gaps."""
    return outages.heartbeat_gaps(_beats(spark, root))


def disconnect_periods(spark: SparkSession, root: str) -> DataFrame:
    """Silences longer than eight hours per gateway series."""
    return outages.disconnect_periods(_beats(spark, root))


def outage_seconds_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily outage totals per gateway and message type."""
    return outages.outage_seconds_daily(outages.disconnect_periods(_beats(spark, root)))


def gateway_outage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly outage count, total and longest outage of each gateway's own beats."""
    return outages.gateway_outage_summary(outages.disconnect_periods(_beats(spark, root)))


def outage_oven_activity(spark: SparkSession, root: str) -> DataFrame:
    """What the ovens behind each gateway did during its long silences."""
    silences = outages.gateway_silences(_beats(spark, root)).where(clock_is_set("silent_from"))
    return fleet.oven_activity(stored(silences, "silences"), tables.machine_events(spark, root))


def shared_gateway_outages(spark: SparkSession, root: str) -> DataFrame:
    """Long gateway silences, with how many others overlapped and how many began and ended together."""
    return incidents.shared_outages(incidents.typed_silences(_beats(spark, root)))


def gateway_unusual_hours(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hours in which a gateway beat far less or more than usual; the usual beats are kept as a table in ``out``."""
    hours = stored(incidents.hourly_beats(_beats(spark, root)), "gateway-hours")
    out = out or work_dir(spark, "expected-beats")
    expected = incidents.expected_beats(hours)
    expected.write.mode("overwrite").parquet(out)
    return incidents.unusual_hours(hours, spark.read.schema(expected.schema).parquet(out))


def device_silent_days(spark: SparkSession, root: str) -> DataFrame:
    """Days when a device was silent although its gateway was beating."""
    return fleet.device_silent_days(_beats(spark, root))


def device_type_cohort(spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX) -> DataFrame:
    """Gateways hosting a device of the given id prefix."""
    return cohorts.device_type_cohort(hb.device_heartbeats(_beats(spark, root)), prefix)


def disconnected_cohort(spark: SparkSession, root: str, since: str | None = None) -> DataFrame:
    """Gateways with at least one edge-only day on or after ``since``."""
    return cohorts.disconnected_cohort(
        outages.disconnect_streaks(_edge_only(_beats(spark, root))), since
    )


def cohort_intersection(
    spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX, since: str = "2025-10-22"
) -> DataFrame:
    """Gateways hosting a device type that also had recent edge-only days."""
    beats = _beats(spark, root)
    a = cohorts.device_type_cohort(hb.device_heartbeats(beats), prefix)
    b = cohorts.disconnected_cohort(outages.disconnect_streaks(_edge_only(beats)), since)
    return cohorts.cohort_intersection(a, b)


def cohort_capped(
    spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX, n: int = cohorts.DEFAULT_CAP
) -> DataFrame:
    """The first ``n`` gateways of a device-type cohort in id order."""
    return cohorts.cohort_capped(device_type_cohort(spark, root, prefix), n)


def cohort_heartbeats(spark: SparkSession, root: str, prefix: str = cohorts.DEFAULT_PREFIX) -> DataFrame:
    """All messages of the gateways in a device-type cohort."""
    beats = _beats(spark, root)
    cohort = cohorts.device_type_cohort(hb.device_heartbeats(beats), prefix)
    return cohorts.cohort_messages(beats, cohort)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Heartbeats filed under a storage date other than their event date."""
    return fleet.late_arrival_report(_beats(spark, root))


def gateway_health_daily(spark: SparkSession, root: str) -> DataFrame:
    """One daily health row per gateway."""
    return fleet.gateway_health_daily(stored(hb.sender_hours(_beats(spark, root)), "sender-hours"))


def fleet_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily fleet connectivity summary."""
    return fleet.fleet_daily_summary(stored(hb.sender_hours(_beats(spark, root)), "sender-hours"))


def device_type_daily_presence(spark: SparkSession, root: str) -> DataFrame:
    """Reporting devices and beats per device type and day."""
    beats = _beats(spark, root)
    return fleet.device_type_daily_presence(hb.device_heartbeats(beats), tables.device_types(spark, root))


def approx_devices_per_gateway_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per gateway and day."""
    return fleet.approx_devices_per_gateway_day(hb.device_heartbeats(_beats(spark, root)))


def shared_device_gateway_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of gateways linked by devices reporting under several of them."""
    return graph.gateway_groups(hb.device_heartbeats(_beats(spark, root)))

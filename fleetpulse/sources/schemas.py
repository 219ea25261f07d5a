"""Declared schemas of the telemetry inputs.

Every payload leaf is a nullable string, as read from JSON; readings are
converted to numbers by :func:`fleetpulse.functions.measure`.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Capture envelope as stored by the hub's capture feature, plus the storage
# hour folder and hub partition it was read from.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("sequence_number", LongType(), False),
        StructField("offset", StringType(), False),
        StructField("enqueued_time_utc", StringType(), False),
        StructField("system_properties", MapType(StringType(), StringType()), False),
        StructField("properties", MapType(StringType(), StringType()), False),
        StructField("body", StringType(), False),
        StructField("hub_partition", IntegerType(), False),
        StructField("blob_hour", StringType(), False),
    ]
)

# Avro reader schema of capture files: the six envelope fields, with both
# property maps and the body read as strings (a body stored as Avro bytes is
# converted to text by the reader).
CAPTURE_AVRO_SCHEMA = """
{"type": "record", "name": "CaptureEnvelope",
 "fields": [
  {"name": "SequenceNumber", "type": "long"},
  {"name": "Offset", "type": "string"},
  {"name": "EnqueuedTimeUtc", "type": "string"},
  {"name": "SystemProperties", "type": {"type": "map", "values": "string"}},
  {"name": "Properties", "type": {"type": "map", "values": "string"}},
  {"name": "Body", "type": "string"}
 ]}
"""

HEARTBEAT_SCHEMA = StructType(
    [
        StructField("message_type", StringType()),
        StructField("em_id", StringType()),
        StructField("device_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("fw_version", StringType()),
        StructField("blob_hour", StringType()),
    ]
)

# Payload fields of a machine event, in schema order.
PAYLOAD_FIELDS = [
    "event", "op_id", "event_id", "c", "state", "cktype", "g", "sg", "i", "cktime",
    "sp_hx", "t_hx", "r", "t_rem", "avg_wav_cur", "day_volt_sag_ct",
    "day_volt_spike_ct", "max_volts", "min_volts", "tot_energy",
]

PAYLOAD_SCHEMA = StructType([StructField(f, StringType()) for f in PAYLOAD_FIELDS])

MACHINE_EVENT_BODY_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("version", StringType()),
        StructField("device_type", StringType()),
        StructField("body", PAYLOAD_SCHEMA),
    ]
)

MACHINE_EVENT_SCHEMA = StructType(
    [
        StructField("device_id", StringType()),
        StructField("em_id", StringType()),
        StructField("timestamp", StringType()),
        StructField("body", MACHINE_EVENT_BODY_SCHEMA),
        StructField("blob_hour", StringType()),
    ]
)

WATCHLIST_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("em_id", StringType()),
        StructField("added_at", TimestampType()),
        StructField("note", StringType()),
    ]
)

DEVICE_TYPES_SCHEMA = StructType(
    [
        StructField("prefix", StringType()),
        StructField("device_type", StringType()),
        StructField("emits_machine_events", BooleanType()),
        StructField("description", StringType()),
    ]
)

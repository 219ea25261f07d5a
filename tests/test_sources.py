"""Capture Avro files in hour folders read back as envelopes, and the capture keep rules."""

import os

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def test_json_hour_folders_plain_layout(spark, scratch):
    from fleetpulse.sources import json_lines, schemas

    # Made-up heartbeat lines for the test, in two plain hour folders and one malformed line.
    lines = {
        "2025/10/15/08": ['{"message_type":"edge_heartbeat","em_id":"gw 1","timestamp":"2025-10-15T08:00:00Z","extra":1}'],
        "2025/10/15/09": ['{"message_type":"device_heartbeat","em_id":"gw 1","device_id":"OVN-1"}', "{truncated"],
    }
    for hour, ls in lines.items():
        spark.createDataFrame([(x,) for x in ls], "value string").coalesce(1).write.text(os.path.join(scratch, hour))
    paths = json_lines.hour_paths(scratch, ["2025-10-15"], ["08", "09"])
    got = json_lines.read_json_messages(spark, paths, schemas.HEARTBEAT_SCHEMA)
    rows = sorted(((r.blob_hour, r.message_type, r.device_id) for r in got.collect()), key=repr)
    assert rows == sorted([("2025/10/15/08", "edge_heartbeat", None), ("2025/10/15/09", None, None),
                           ("2025/10/15/09", "device_heartbeat", "OVN-1")], key=repr)
    only8 = json_lines.read_json_messages(spark, json_lines.hour_paths(scratch, ["2025-10-15"], ["08"]),
                                          schemas.HEARTBEAT_SCHEMA)
    assert only8.count() == 1

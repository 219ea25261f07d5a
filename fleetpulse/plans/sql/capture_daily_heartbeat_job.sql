-- The four daily tables of 2025-10-15 computed from the heartbeat bodies kept from that day's capture hours.
WITH k AS (
  SELECT blob_hour, json_extract_string(body, '$.message_type') AS message_type, json_extract_string(body, '$.em_id') AS em_id,
         json_extract_string(body, '$.device_id') AS device_id, json_extract_string(body, '$.timestamp') AS "timestamp"
  FROM capture_records
  WHERE starts_with(blob_hour, '2025/10/15/') AND list_contains(map_keys(system_properties), 'iothub-connection-device-id')
    AND contains(body, 'heartbeat') AND coalesce(json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)),
d AS (SELECT * FROM k WHERE substring("timestamp", 1, 10) = '2025-10-15'),
e AS (SELECT em_id, "timestamp" AS t, substring("timestamp", 1, 10) AS eventdate, substring("timestamp", 12, 2) AS eventhour
      FROM d WHERE message_type = 'edge_heartbeat'),
v AS (SELECT device_id, em_id, "timestamp" AS t, substring("timestamp", 1, 10) AS eventdate, substring("timestamp", 12, 2) AS eventhour
      FROM d WHERE message_type = 'device_heartbeat')
SELECT 'edge_presence' AS "table", em_id, NULL AS device_id, eventdate, NULL AS eventhour, NULL::BIGINT AS cnt, max(t) AS max_eventtime
FROM e GROUP BY em_id, eventdate
UNION ALL
SELECT 'device_mapping', em_id, device_id, eventdate, NULL, NULL::BIGINT, max(t) FROM v GROUP BY device_id, em_id, eventdate
UNION ALL
SELECT 'edge_hours', em_id, NULL, eventdate, eventhour, count(*), max(t) FROM e
GROUP BY em_id, eventdate, eventhour HAVING count(*) BETWEEN 2 AND 18
UNION ALL
SELECT 'device_hours', NULL, device_id, eventdate, eventhour, count(*), max(t) FROM v
GROUP BY device_id, eventdate, eventhour HAVING count(*) BETWEEN 2 AND 18

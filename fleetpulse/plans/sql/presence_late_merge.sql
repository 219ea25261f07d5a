-- Presence and mapping over every row, wherever filed, stacked.
SELECT 'edge_presence' AS "table", em_id, NULL AS device_id, substring("timestamp", 1, 10) AS eventdate,
       max("timestamp") AS max_eventtime
FROM heartbeats WHERE message_type = 'edge_heartbeat' GROUP BY em_id, substring("timestamp", 1, 10)
UNION ALL
SELECT 'device_mapping', em_id, device_id, substring("timestamp", 1, 10), max("timestamp")
FROM heartbeats WHERE message_type = 'device_heartbeat' GROUP BY device_id, em_id, substring("timestamp", 1, 10)

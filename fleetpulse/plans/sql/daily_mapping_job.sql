-- Device-to-gateway mapping of 2025-10-15 from that day's own folders.
SELECT device_id, em_id, substring("timestamp", 1, 10) AS eventdate, max("timestamp") AS latest_devicehb
FROM heartbeats WHERE message_type = 'device_heartbeat' AND starts_with(blob_hour, '2025/10/15/')
  AND substring("timestamp", 1, 10) = '2025-10-15'
GROUP BY 1, 2, 3

-- Device-to-gateway pairs per day with the latest beat text.
SELECT device_id, em_id, substring("timestamp", 1, 10) AS eventdate, max("timestamp") AS latest_devicehb
FROM heartbeats WHERE message_type = 'device_heartbeat' GROUP BY 1, 2, 3

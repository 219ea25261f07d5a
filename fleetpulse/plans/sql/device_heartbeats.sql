-- Device heartbeats with device id, gateway id and event time text.
SELECT device_id, em_id, "timestamp" AS eventtime FROM heartbeats WHERE message_type = 'device_heartbeat'

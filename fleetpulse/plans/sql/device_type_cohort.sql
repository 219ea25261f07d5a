-- Gateways hosting a device whose id starts with 'OVN-'.
SELECT DISTINCT em_id FROM heartbeats
WHERE message_type = 'device_heartbeat' AND starts_with(device_id, 'OVN-') AND em_id IS NOT NULL

-- Kept bodies: identified sender and the term 'heartbeat' in the raw text.
SELECT hub_partition, sequence_number, body FROM capture_records
WHERE list_contains(map_keys(system_properties), 'iothub-connection-device-id') AND contains(body, 'heartbeat')

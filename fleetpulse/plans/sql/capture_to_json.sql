-- Kept bodies of the storage hour 2025/10/15/08 as text lines.
SELECT body AS value FROM capture_records WHERE blob_hour = '2025/10/15/08'
  AND list_contains(map_keys(system_properties), 'iothub-connection-device-id') AND contains(body, 'heartbeat')

-- Kept bodies of every storage hour of 2025-10-15, labelled by folder hour.
SELECT blob_hour AS folder_hour, body AS value FROM capture_records WHERE starts_with(blob_hour, '2025/10/15/')
  AND list_contains(map_keys(system_properties), 'iothub-connection-device-id') AND contains(body, 'heartbeat')

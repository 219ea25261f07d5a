-- Kept bodies of every storage hour of 2025-10-14 to 2025-10-16, labelled by folder hour.
SELECT blob_hour AS folder_hour, body AS value FROM capture_records
WHERE substring(blob_hour, 1, 10) IN ('2025/10/14', '2025/10/15', '2025/10/16')
  AND list_contains(map_keys(system_properties), 'iothub-connection-device-id') AND contains(body, 'heartbeat')

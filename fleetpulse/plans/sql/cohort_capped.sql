-- The 5000 smallest ids of the 'OVN-' device-type cohort.
SELECT em_id FROM (SELECT DISTINCT em_id FROM heartbeats
  WHERE message_type = 'device_heartbeat' AND starts_with(device_id, 'OVN-') AND em_id IS NOT NULL)
ORDER BY em_id COLLATE "C" LIMIT 5000

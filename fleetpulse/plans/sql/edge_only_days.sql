-- Gateway-days with gateway beats and no device beats.
SELECT DISTINCT em_id, substring("timestamp", 1, 10) AS eventdate FROM heartbeats e
WHERE message_type = 'edge_heartbeat' AND NOT EXISTS (
  SELECT 1 FROM heartbeats d WHERE d.message_type = 'device_heartbeat'
    AND d.em_id = e.em_id AND substring(d."timestamp", 1, 10) = substring(e."timestamp", 1, 10))

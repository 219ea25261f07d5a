-- Devices seen under more than one gateway.
SELECT device_id, count(DISTINCT em_id) AS em_id_cnt FROM heartbeats
WHERE message_type = 'device_heartbeat' GROUP BY 1 HAVING count(DISTINCT em_id) > 1

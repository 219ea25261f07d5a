-- Gateways relaying more than one device.
SELECT em_id, count(DISTINCT device_id) AS device_id_cnt FROM heartbeats
WHERE message_type = 'device_heartbeat' GROUP BY 1 HAVING count(DISTINCT device_id) > 1

-- Gateway days without a beat of the devices that last reported through the gateway.
WITH b AS (
  SELECT message_type, device_id, em_id, CASE WHEN regexp_full_match(substring("timestamp", 1, 10), '\d{4}-\d{2}-\d{2}') THEN try_cast(substring("timestamp", 1, 10) AS DATE) END AS d
  FROM heartbeats),
v AS (SELECT DISTINCT * FROM b WHERE d IS NOT NULL AND year(d) <> 1970),
dev AS (SELECT * FROM v WHERE message_type = 'device_heartbeat' AND device_id IS NOT NULL),
up AS (SELECT DISTINCT em_id, d FROM v WHERE message_type = 'edge_heartbeat'),
days AS (SELECT device_id, u.d, max(m.d) AS mapped FROM (SELECT DISTINCT d FROM up) u
         JOIN dev m ON m.d < u.d AND m.em_id IS NOT NULL GROUP BY 1, 2)
SELECT k.device_id, m.em_id, k.d AS eventdate, k.mapped AS mapped_date
FROM days k JOIN dev m ON m.device_id = k.device_id AND m.d = k.mapped AND m.em_id IS NOT NULL
JOIN up ON up.em_id = m.em_id AND up.d = k.d
WHERE NOT EXISTS (SELECT 1 FROM dev x WHERE x.device_id = k.device_id AND x.d = k.d)

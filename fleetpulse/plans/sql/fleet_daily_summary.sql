-- Daily fleet connectivity summary.
WITH b AS (SELECT message_type, em_id, device_id, substring("timestamp", 1, 10) AS d, substring("timestamp", 12, 2) AS h
           FROM heartbeats WHERE message_type IN ('edge_heartbeat', 'device_heartbeat')),
days AS (SELECT DISTINCT d FROM b WHERE d IS NOT NULL),
up AS (SELECT d, count(DISTINCT em_id) FILTER (WHERE message_type = 'edge_heartbeat') AS g,
              count(DISTINCT device_id) FILTER (WHERE message_type = 'device_heartbeat') AS v FROM b GROUP BY d),
eo AS (SELECT e.d, count(*) AS n FROM (SELECT DISTINCT em_id, d FROM b WHERE message_type = 'edge_heartbeat') e
       WHERE e.em_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM b x WHERE x.message_type = 'device_heartbeat'
             AND x.em_id = e.em_id AND x.d = e.d) GROUP BY e.d),
ih AS (SELECT d, count(*) AS n FROM (SELECT em_id, d, h FROM b WHERE message_type = 'edge_heartbeat'
       GROUP BY em_id, d, h HAVING count(*) BETWEEN 2 AND 18) GROUP BY d)
SELECT days.d AS eventdate, coalesce(up.g, 0) AS gateways_up, coalesce(up.v, 0) AS devices_up,
       coalesce(eo.n, 0) AS edge_only_gateways, coalesce(ih.n, 0) AS irregular_gateway_hours
FROM days LEFT JOIN up ON up.d = days.d LEFT JOIN eo ON eo.d = days.d LEFT JOIN ih ON ih.d = days.d

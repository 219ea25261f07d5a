-- Machine events within each long silence of their gateway.
WITH p AS (
  SELECT DISTINCT em_id, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM heartbeats WHERE message_type = 'edge_heartbeat' AND em_id IS NOT NULL),
l AS (SELECT em_id, lag(t) OVER (PARTITION BY em_id ORDER BY t) AS silent_from, t AS silent_to FROM p WHERE t IS NOT NULL),
s AS (SELECT *, (epoch_us(silent_to) // 1000000) - (epoch_us(silent_from) // 1000000) AS silent_seconds FROM l),
m AS (
  SELECT em_id, device_id, coalesce(body.body.event = 'op' AND body.body.op_id = 'cook_start', false) AS cook,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM machine_events)
SELECT s.em_id, silent_from, silent_to, silent_seconds, count(m.t) AS oven_events,
       count(DISTINCT m.device_id) AS ovens, count(*) FILTER (WHERE m.cook) AS cook_starts
FROM s LEFT JOIN m ON m.em_id = s.em_id AND m.t > silent_from AND m.t < silent_to
WHERE silent_seconds > 28800 AND year(timezone('UTC', silent_from)) <> 1970
GROUP BY 1, 2, 3, 4

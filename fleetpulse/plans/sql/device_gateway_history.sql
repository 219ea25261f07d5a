-- Runs of successive beats of a device through the same gateway.
WITH b AS (
  SELECT DISTINCT device_id, lower(trim(em_id)) AS gateway,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM heartbeats WHERE message_type = 'device_heartbeat' AND device_id IS NOT NULL AND em_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY t, gateway)
              - row_number() OVER (PARTITION BY device_id, gateway ORDER BY t) AS island
      FROM b WHERE t IS NOT NULL AND year(timezone('UTC', t)) <> 1970),
s AS (SELECT device_id, gateway, min(t) AS valid_from, max(t) AS last_beat FROM o GROUP BY device_id, gateway, island)
SELECT device_id, gateway, valid_from,
       lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from, gateway) AS valid_to, last_beat
FROM s

-- Hourly beats of each gateway against the median of the same hour of the week.
WITH p AS (
  SELECT DISTINCT lower(trim(em_id, ' ')) AS gateway, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM heartbeats WHERE message_type = 'edge_heartbeat' AND em_id IS NOT NULL),
c AS (SELECT gateway, date_trunc('hour', timezone('UTC', t)) AS h, count(*) AS beats
      FROM p WHERE t IS NOT NULL AND year(timezone('UTC', t)) <> 1970 GROUP BY 1, 2),
e AS (SELECT gateway, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c GROUP BY 1),
f AS (SELECT gateway, h, coalesce(beats, 0) AS beats FROM e LEFT JOIN c USING (gateway, h)),
m AS (SELECT *, median(beats) OVER (PARTITION BY gateway, dayofweek(h), hour(h)) AS expected FROM f)
SELECT gateway, timezone('UTC', h) AS hour_start, beats, expected FROM m
WHERE beats < expected / 2 OR beats > expected * 2

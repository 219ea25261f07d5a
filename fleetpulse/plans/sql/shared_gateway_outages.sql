-- Long silences of each gateway, compared with all others.
WITH p AS (
  SELECT DISTINCT lower(trim(em_id, ' ')) AS gateway, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM heartbeats WHERE message_type = 'edge_heartbeat' AND em_id IS NOT NULL),
l AS (SELECT gateway, lag(t) OVER (PARTITION BY gateway ORDER BY t) AS silent_from, t AS silent_to
      FROM p WHERE t IS NOT NULL AND year(timezone('UTC', t)) <> 1970),
s AS (SELECT *, epoch_us(silent_from) // 1000000 AS a, epoch_us(silent_to) // 1000000 AS b FROM l WHERE silent_from IS NOT NULL),
o AS (SELECT * FROM s WHERE b - a > 28800)
SELECT x.gateway, x.silent_from, x.silent_to, x.b - x.a AS silent_seconds, count(*) - 1 AS overlapping,
       count(*) FILTER (WHERE abs(x.a - y.a) <= 600 AND abs(x.b - y.b) <= 600) - 1 AS together
FROM o x JOIN o y ON x.silent_from < y.silent_to AND y.silent_from < x.silent_to
GROUP BY 1, 2, 3, 4

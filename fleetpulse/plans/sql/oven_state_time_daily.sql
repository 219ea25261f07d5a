-- Seconds from each state event to the chamber's next one, divided at midnight.
WITH e AS (
  SELECT device_id, cook_chamber, state,
         CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches(eventtime, '(Z|[+-]\d{2}:\d{2})$') THEN eventtime ELSE eventtime || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM ({{oven_state_events}}) WHERE cook_chamber IS NOT NULL AND state IS NOT NULL),
s AS (SELECT *, epoch_us(t) // 1000000 AS a,
             lead(epoch_us(t) // 1000000) OVER (PARTITION BY device_id, cook_chamber ORDER BY t, state) AS b
      FROM e WHERE t IS NOT NULL),
k AS (SELECT *, a // 86400 AS d FROM s WHERE b - a BETWEEN 1 AND 28800),
p AS (SELECT device_id, cook_chamber, state, d, least(b, (d + 1) * 86400) - a AS n FROM k
      UNION ALL
      SELECT device_id, cook_chamber, state, d + 1, b - (d + 1) * 86400 FROM k WHERE b > (d + 1) * 86400)
SELECT device_id, cook_chamber, state, DATE '1970-01-01' + d::INTEGER AS eventdate, sum(n)::BIGINT AS seconds
FROM p GROUP BY 1, 2, 3, 4

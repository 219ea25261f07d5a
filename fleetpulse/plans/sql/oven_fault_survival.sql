-- Kaplan-Meier estimate of the days until an oven's first fault, by id prefix.
WITH e AS (SELECT device_id, coalesce(body.body.event = 'op' AND body.body.op_id = 'oven_state' AND body.body.state = 'fault', false) AS fault, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM machine_events),
o AS (SELECT device_id, min(timezone('UTC', t))::DATE AS a, max(timezone('UTC', t))::DATE AS z, (min(timezone('UTC', t)) FILTER (WHERE fault))::DATE AS f
      FROM e WHERE t IS NOT NULL AND year(timezone('UTC', t)) <> 1970 GROUP BY 1),
l AS (SELECT (SELECT arg_max(prefix, length(prefix)) FROM device_types WHERE starts_with(device_id, prefix)) AS prefix,
             coalesce(f, z) - a AS day, f IS NOT NULL AS fails FROM o),
r AS (SELECT prefix, day, count(*) FILTER (WHERE fails) AS failures,
             (SELECT count(*) FROM l x WHERE x.prefix = l.prefix AND x.day >= l.day) AS at_risk
      FROM l WHERE prefix IS NOT NULL GROUP BY 1, 2)
SELECT prefix, day::INT AS day, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY prefix ORDER BY day) AS survival
FROM r WHERE failures > 0

-- Hours up of listed gateways by days since listing, beside the mean of unlisted gateways on the same dates.
WITH p AS (
  SELECT lower(trim(em_id, ' ')) AS gateway, timezone('UTC', CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END) AS t
  FROM heartbeats WHERE message_type = 'edge_heartbeat' AND em_id IS NOT NULL),
c AS (SELECT gateway, t::DATE AS date, count(DISTINCT hour(t)) AS hours FROM p WHERE t IS NOT NULL AND year(t) <> 1970 GROUP BY 1, 2),
e AS (SELECT gateway, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM c GROUP BY 1),
u AS (SELECT gateway, date, coalesce(hours, 0) AS hours_up FROM e LEFT JOIN c USING (gateway, date)),
w AS (SELECT list_name, lower(trim(em_id, ' ')) AS gateway, timezone('UTC', min(added_at))::DATE AS start
      FROM gateway_watchlist WHERE em_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT date, avg(hours_up) AS other_hours FROM u WHERE gateway NOT IN (SELECT gateway FROM w) GROUP BY 1)
SELECT list_name, date_diff('day', start, date)::INT AS day, count(*) AS gateways, avg(hours_up) AS listed_hours, avg(other_hours) AS other_hours
FROM w JOIN u USING (gateway) LEFT JOIN o USING (date) GROUP BY 1, 2

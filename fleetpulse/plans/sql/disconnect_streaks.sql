-- Consecutive edge-only days ending on each edge-only day, capped at 8.
WITH e AS (
  SELECT DISTINCT em_id, substring("timestamp", 1, 10) AS d FROM heartbeats x
  WHERE message_type = 'edge_heartbeat' AND NOT EXISTS (
    SELECT 1 FROM heartbeats y WHERE y.message_type = 'device_heartbeat'
      AND y.em_id = x.em_id AND substring(y."timestamp", 1, 10) = substring(x."timestamp", 1, 10))),
v AS (SELECT em_id, try_strptime(d, '%Y-%m-%d')::DATE AS eventdate FROM e
      WHERE regexp_full_match(d, '\d{4}-\d{2}-\d{2}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL),
i AS (SELECT em_id, eventdate,
             eventdate - CAST(row_number() OVER (PARTITION BY em_id ORDER BY eventdate) AS INTEGER) AS island
      FROM v)
SELECT em_id, eventdate,
       CAST(least(8, row_number() OVER (PARTITION BY em_id, island ORDER BY eventdate)) AS INTEGER) AS running_days
FROM i

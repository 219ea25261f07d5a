-- Edge-only streaks over the 15 days 2025-10-14 to 2025-10-28, each day from its own folders.
WITH w AS (SELECT * FROM heartbeats
           WHERE replace(substring(blob_hour, 1, 10), '/', '-') BETWEEN '2025-10-14' AND '2025-10-28'
             AND substring("timestamp", 1, 10) = replace(substring(blob_hour, 1, 10), '/', '-')),
e AS (SELECT DISTINCT em_id, substring("timestamp", 1, 10) AS d FROM w x
      WHERE message_type = 'edge_heartbeat' AND NOT EXISTS (
        SELECT 1 FROM w y WHERE y.message_type = 'device_heartbeat' AND y.em_id = x.em_id
          AND substring(y."timestamp", 1, 10) = substring(x."timestamp", 1, 10))),
v AS (SELECT em_id, CAST(d AS DATE) AS eventdate FROM e),
i AS (SELECT em_id, eventdate,
             eventdate - CAST(row_number() OVER (PARTITION BY em_id ORDER BY eventdate) AS INTEGER) AS island FROM v)
SELECT em_id, eventdate,
       CAST(least(8, row_number() OVER (PARTITION BY em_id, island ORDER BY eventdate)) AS INTEGER) AS running_days
FROM i

-- Distinct clean heartbeat messages with parsed times, first storage hour and copy count.
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                    ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t
  FROM heartbeats)
SELECT message_type, em_id, device_id, "timestamp", min(t) AS event_time,
       CAST(strftime(timezone('UTC', min(t)), '%Y-%m-%d') AS DATE) AS eventdate,
       min(blob_hour) AS first_blob_hour, count(*) AS copies
FROM p WHERE message_type IN ('edge_heartbeat', 'device_heartbeat') AND em_id IS NOT NULL AND t IS NOT NULL
GROUP BY 1, 2, 3, 4

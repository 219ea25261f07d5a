-- Messages and oven faults of every listed gateway, with ids matched whatever their case and outer spaces.
WITH w AS (SELECT list_name, lower(trim(em_id)) AS gateway, min(added_at) AS first_added FROM gateway_watchlist
           WHERE em_id IS NOT NULL GROUP BY 1, 2),
b AS (SELECT lower(trim(em_id)) AS gateway, count(*) FILTER (WHERE message_type = 'edge_heartbeat') AS edge_beats,
             count(DISTINCT device_id) FILTER (WHERE message_type = 'device_heartbeat') AS devices,
             max(CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp" ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END) AS last_beat
      FROM heartbeats WHERE message_type IN ('edge_heartbeat', 'device_heartbeat') GROUP BY 1),
f AS (SELECT lower(trim(em_id)) AS gateway, count(*) AS fault_events FROM ({{oven_state_events}}) WHERE state = 'fault' GROUP BY 1)
SELECT list_name, gateway, first_added, coalesce(edge_beats, 0) AS edge_beats, coalesce(devices, 0) AS devices, last_beat,
       coalesce(fault_events, 0) AS fault_events
FROM w LEFT JOIN b USING (gateway) LEFT JOIN f USING (gateway)

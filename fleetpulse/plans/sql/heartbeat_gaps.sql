-- Every heartbeat with its previous beats, series bounds and gap lengths (whole-partition windows).
WITH p AS (
  SELECT message_type, em_id, "timestamp" AS txt,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                 ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t,
         row_number() OVER () AS rid
  FROM heartbeats),
w AS (
  SELECT message_type, em_id, t, txt,
         lag(t) OVER (PARTITION BY em_id, message_type ORDER BY t, rid) AS lag_timestamp,
         lag(message_type) OVER (PARTITION BY em_id ORDER BY t, message_type, rid) AS lag_message_type,
         lag(t) OVER (PARTITION BY em_id ORDER BY t, message_type, rid) AS prev_any,
         max(t) OVER (PARTITION BY em_id, message_type) AS latest_selfhb_timestamp,
         max(t) OVER (PARTITION BY em_id) AS latest_timestamp,
         min(t) OVER (PARTITION BY em_id, message_type) AS earliest_selfhb_timestamp
  FROM p WHERE t IS NOT NULL)
SELECT message_type, em_id, t AS "timestamp", substring(txt, 1, 10) AS eventdate, substring(txt, 12, 2) AS eventhour,
       lag_timestamp, lag_message_type, latest_selfhb_timestamp, latest_timestamp, earliest_selfhb_timestamp,
       (epoch_us(t) // 1000000) - (epoch_us(lag_timestamp) // 1000000) AS self_hb_diff,
       (epoch_us(t) // 1000000) - (epoch_us(prev_any) // 1000000) AS any_hb_diff,
       (epoch_us(latest_timestamp) // 1000000) - (epoch_us(latest_selfhb_timestamp) // 1000000) AS disconnect_hb_diff
FROM w

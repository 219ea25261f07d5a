-- Silences longer than 28800 s between beats of a series, or after its last beat.
WITH p AS (
  SELECT message_type, em_id,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
              THEN try_cast(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                                 ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) END AS t,
         row_number() OVER () AS rid
  FROM heartbeats),
w AS (
  SELECT message_type, em_id, t,
         lag(t) OVER (PARTITION BY em_id, message_type ORDER BY t, rid) AS lag_timestamp,
         lag(message_type) OVER (PARTITION BY em_id ORDER BY t, message_type, rid) AS lag_message_type,
         lag(t) OVER (PARTITION BY em_id ORDER BY t, message_type, rid) AS prev_any,
         max(t) OVER (PARTITION BY em_id, message_type) AS latest_selfhb_timestamp,
         max(t) OVER (PARTITION BY em_id) AS latest_timestamp,
         min(t) OVER (PARTITION BY em_id, message_type) AS earliest_selfhb_timestamp
  FROM p WHERE t IS NOT NULL),
g AS (
  SELECT *, (epoch_us(t) // 1000000) - (epoch_us(lag_timestamp) // 1000000) AS self_d,
         (epoch_us(t) // 1000000) - (epoch_us(prev_any) // 1000000) AS any_d,
         (epoch_us(latest_timestamp) // 1000000) - (epoch_us(latest_selfhb_timestamp) // 1000000) AS disc_d
  FROM w),
k AS (
  SELECT *, coalesce(t = latest_selfhb_timestamp AND disc_d > 28800, false) AS tail FROM g),
r AS (
  SELECT *, coalesce(tail AND self_d < 28800, false) AS is_trailing FROM k
  WHERE coalesce(self_d > 28800, false) OR coalesce(any_d > 28800, false) OR tail)
SELECT message_type, em_id,
       CASE WHEN is_trailing THEN latest_timestamp ELSE t END AS to_timestamp,
       CASE WHEN is_trailing THEN t ELSE lag_timestamp END AS from_timestamp,
       strftime(timezone('UTC', CASE WHEN is_trailing THEN t ELSE lag_timestamp END), '%Y-%m-%d') AS eventdate,
       lag_message_type AS prior_message_type, earliest_selfhb_timestamp, latest_timestamp, latest_selfhb_timestamp,
       CASE WHEN is_trailing THEN disc_d ELSE self_d END AS self_hb_diff, any_d AS any_hb_diff, disc_d AS disconnect_hb_diff
FROM r

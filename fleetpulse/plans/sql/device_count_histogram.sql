-- Irregular device-hours by beat count per day.
WITH h AS (
  SELECT device_id, substring("timestamp", 1, 10) AS eventdate, count(*) AS c
  FROM heartbeats WHERE message_type = 'device_heartbeat'
  GROUP BY device_id, substring("timestamp", 1, 10), substring("timestamp", 12, 2)
  HAVING count(*) BETWEEN 2 AND 18)
SELECT eventdate, c AS hourly_hb_count, count(*) AS cnt, count(DISTINCT device_id) AS device_count
FROM h GROUP BY 1, 2 ORDER BY hourly_hb_count DESC, eventdate NULLS FIRST

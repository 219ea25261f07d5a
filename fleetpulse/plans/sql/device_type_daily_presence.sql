-- Reporting devices and beats per device type (id prefix) and day.
WITH b AS (SELECT device_id, substring("timestamp", 1, 10) AS eventdate FROM heartbeats
           WHERE message_type = 'device_heartbeat' AND device_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT coalesce(t.device_type, 'unknown') AS device_type, b.eventdate,
       count(DISTINCT b.device_id) AS devices, count(*) AS beats
FROM b LEFT JOIN device_types t ON starts_with(b.device_id, t.prefix)
GROUP BY 1, 2

-- Device-hours with 2 to 18 beats.
SELECT device_id, substring("timestamp", 1, 10) AS eventdate, substring("timestamp", 12, 2) AS eventhour,
       count(*) AS cnt, max("timestamp") AS max_eventtime
FROM heartbeats WHERE message_type = 'device_heartbeat'
GROUP BY 1, 2, 3 HAVING count(*) BETWEEN 2 AND 18

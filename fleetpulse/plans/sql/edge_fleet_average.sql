-- Irregular gateway-hours beside the mean count of the same hour.
WITH h AS (
  SELECT em_id, substring("timestamp", 1, 10) AS eventdate, substring("timestamp", 12, 2) AS eventhour,
         count(*) AS cnt, max("timestamp") AS max_eventtime
  FROM heartbeats WHERE message_type = 'edge_heartbeat'
  GROUP BY 1, 2, 3 HAVING count(*) BETWEEN 2 AND 18)
SELECT em_id, eventdate, eventhour, cnt,
       avg(cnt) OVER (PARTITION BY eventdate, eventhour) AS "fleetAvg_Count", max_eventtime
FROM h

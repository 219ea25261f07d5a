-- Days each gateway beat, with its latest beat text.
SELECT em_id, substring("timestamp", 1, 10) AS eventdate, max("timestamp") AS latest_edgehb
FROM heartbeats WHERE message_type = 'edge_heartbeat' GROUP BY 1, 2

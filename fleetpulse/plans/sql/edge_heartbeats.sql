-- Gateway heartbeats with their gateway id and event time text.
SELECT em_id, "timestamp" AS eventtime FROM heartbeats WHERE message_type = 'edge_heartbeat'

-- Oven state changes flattened from nested machine messages.
SELECT body.body.event AS event, body.body.op_id AS op_id, body.body.c AS cook_chamber, body.body.state AS state,
       body.type AS message_type, body.version AS version, body.device_type AS device_type, device_id, em_id,
       "timestamp" AS eventtime
FROM machine_events WHERE body.body.event = 'op' AND body.body.op_id = 'oven_state'

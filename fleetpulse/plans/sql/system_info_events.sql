-- System enter-info and leave-info events.
SELECT body.body.event AS event, body.body.event_id AS event_id,
       body.type AS message_type, body.version AS version, body.device_type AS device_type, device_id, em_id,
       "timestamp" AS eventtime
FROM machine_events WHERE body.body.event = 'sys' AND body.body.event_id IN ('enter_info', 'leave_info')

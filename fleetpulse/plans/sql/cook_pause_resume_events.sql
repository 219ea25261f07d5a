-- Cook pauses and resumes with reason, temperatures and time remaining.
SELECT body.body.event AS event, body.body.op_id AS op_id, body.body.c AS cook_chamber, body.body.r AS reason,
       CASE WHEN regexp_full_match(body.body.sp_hx, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.sp_hx AS DOUBLE) END AS oven_set_point,
       CASE WHEN regexp_full_match(body.body.t_hx, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.t_hx AS DOUBLE) END AS oven_heater_temp,
       CASE WHEN regexp_full_match(body.body.t_rem, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.t_rem AS DOUBLE) END AS cook_time_remaining,
       body.type AS message_type, body.version AS version, body.device_type AS device_type, device_id, em_id,
       "timestamp" AS eventtime
FROM machine_events WHERE body.body.event = 'op' AND body.body.op_id IN ('cook_pause', 'cook_resume')

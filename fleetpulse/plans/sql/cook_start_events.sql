-- Cook starts with cook time and temperatures as numbers.
SELECT body.body.event AS event, body.body.op_id AS op_id, body.body.c AS cook_chamber,
       CASE WHEN regexp_full_match(body.body.cktime, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.cktime AS DOUBLE) END AS cook_durn,
       body.body.cktype AS cook_type, body.body.g AS recipe_group, body.body.sg AS recipe_subgroup, body.body.i AS cook_qty,
       CASE WHEN regexp_full_match(body.body.sp_hx, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.sp_hx AS DOUBLE) END AS oven_set_point,
       CASE WHEN regexp_full_match(body.body.t_hx, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.t_hx AS DOUBLE) END AS oven_heater_temp,
       body.type AS message_type, body.version AS version, body.device_type AS device_type, device_id, em_id,
       "timestamp" AS eventtime
FROM machine_events WHERE body.body.event = 'op' AND body.body.op_id = 'cook_start'

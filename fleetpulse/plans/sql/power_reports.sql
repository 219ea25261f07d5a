-- Daily power reports with all readings as numbers.
SELECT body.body.event AS event, body.body.event_id AS event_id,
       CASE WHEN regexp_full_match(body.body.avg_wav_cur, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.avg_wav_cur AS DOUBLE) END AS daily_avg_peak_current,
       CASE WHEN regexp_full_match(body.body.day_volt_sag_ct, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.day_volt_sag_ct AS DOUBLE) END AS daily_voltage_sag_observed_cnt,
       CASE WHEN regexp_full_match(body.body.day_volt_spike_ct, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.day_volt_spike_ct AS DOUBLE) END AS daily_voltage_spike_observed_cnt,
       CASE WHEN regexp_full_match(body.body.max_volts, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.max_volts AS DOUBLE) END AS daily_max_voltage_observed,
       CASE WHEN regexp_full_match(body.body.min_volts, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.min_volts AS DOUBLE) END AS daily_min_voltage_observed,
       CASE WHEN regexp_full_match(body.body.tot_energy, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(body.body.tot_energy AS DOUBLE) END AS daily_total_energy_used,
       body.type AS message_type, body.version AS version, body.device_type AS device_type, device_id, em_id,
       "timestamp" AS eventtime
FROM machine_events WHERE body.body.event = 'sys' AND body.body.event_id = 'pwr_rpt'

-- Faults, slow cooks, heater lag and unusual energy use of every oven.
WITH d AS (SELECT DISTINCT device_id FROM machine_events),
c AS (SELECT device_id, count(*) AS cook_starts, avg(oven_set_point - oven_heater_temp) AS heater_gap FROM ({{cook_start_events}}) GROUP BY 1),
s AS (SELECT device_id, count(*) AS slow_cooks FROM ({{cook_duration_out_of_control}}) WHERE cook_durn > UCL GROUP BY 1),
f AS (SELECT device_id, count(*) AS fault_events,
             max(CASE WHEN regexp_full_match(eventtime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
       THEN try_cast(CASE WHEN regexp_matches(eventtime, '(Z|[+-]\d{2}:\d{2})$') THEN eventtime ELSE eventtime || 'Z' END AS TIMESTAMPTZ) END) AS last_fault
      FROM ({{oven_state_events}}) WHERE state = 'fault' GROUP BY 1),
e AS (SELECT p.device_id, count(*) AS energy_alerts FROM ({{power_reports}}) p JOIN ({{power_energy_limits}}) l ON p.device_id = l.device_id
      WHERE p.daily_total_energy_used > l.UCL OR p.daily_total_energy_used < l.LCL GROUP BY 1)
SELECT device_id, coalesce(cook_starts, 0) AS cook_starts, coalesce(slow_cooks, 0) AS slow_cooks, heater_gap,
       coalesce(fault_events, 0) AS fault_events, last_fault, coalesce(energy_alerts, 0) AS energy_alerts
FROM d LEFT JOIN c USING (device_id) LEFT JOIN s USING (device_id) LEFT JOIN f USING (device_id) LEFT JOIN e USING (device_id)

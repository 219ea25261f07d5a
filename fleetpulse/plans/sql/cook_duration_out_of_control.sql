-- Cook starts outside their (chamber, type, day) three-sigma cook-time limits.
WITH s AS (SELECT *, substring(eventtime, 1, 10) AS eventdate FROM ({{cook_start_events}})),
l AS (SELECT cook_chamber, cook_type, eventdate, avg(cook_durn) + 3 * stddev_samp(cook_durn) AS UCL,
             avg(cook_durn) - 3 * stddev_samp(cook_durn) AS LCL FROM s GROUP BY 1, 2, 3)
SELECT s.device_id, s.em_id, s.eventtime, s.cook_chamber, s.cook_type, s.eventdate, s.cook_durn, l.LCL, l.UCL
FROM s JOIN l ON s.cook_chamber IS NOT DISTINCT FROM l.cook_chamber AND s.cook_type IS NOT DISTINCT FROM l.cook_type
            AND s.eventdate IS NOT DISTINCT FROM l.eventdate
WHERE s.cook_durn IS NOT NULL AND (s.cook_durn < l.LCL OR s.cook_durn > l.UCL)

-- Pause and resume counts per op, reason, chamber and day.
SELECT op_id, reason, cook_chamber, substring(eventtime, 1, 10) AS eventdate, count(*) AS cnt,
       avg(cook_time_remaining) AS avg_time_remaining
FROM ({{cook_pause_resume_events}}) GROUP BY 1, 2, 3, 4

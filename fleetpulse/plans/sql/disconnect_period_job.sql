-- The outage periods, as written by the job.
SELECT * FROM ({{disconnect_periods}})

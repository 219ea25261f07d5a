-- Merging day by day ends with the same outage periods as one full computation.
SELECT * FROM ({{disconnect_periods}})

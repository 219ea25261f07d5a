-- A resumed backfill ends as one clean run of the same dates.
SELECT * FROM ({{capture_backfill_dates}})

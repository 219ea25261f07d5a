-- Oven state events per chamber, state, day and hour.
SELECT cook_chamber, state, substring(eventtime, 1, 10) AS eventdate, substring(eventtime, 12, 2) AS hour, count(*) AS cnt
FROM ({{oven_state_events}}) GROUP BY 1, 2, 3, 4

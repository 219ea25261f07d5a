-- Oven state events per chamber, state and day.
SELECT cook_chamber, state, substring(eventtime, 1, 10) AS eventdate, count(*) AS cnt
FROM ({{oven_state_events}}) GROUP BY 1, 2, 3

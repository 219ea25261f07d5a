-- Oven state events per device, chamber and state.
SELECT device_id, cook_chamber, state, count(*) AS cnt FROM ({{oven_state_events}}) GROUP BY 1, 2, 3

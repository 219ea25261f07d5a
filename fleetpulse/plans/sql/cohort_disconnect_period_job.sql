-- Outage periods of 'OVN-' cohort gateways that had edge-only days in the window ending 2025-10-28.
SELECT message_type, em_id AS emid, to_timestamp, from_timestamp, eventdate, prior_message_type,
       earliest_selfhb_timestamp, latest_timestamp, latest_selfhb_timestamp, self_hb_diff, any_hb_diff,
       disconnect_hb_diff
FROM ({{disconnect_periods}})
WHERE em_id IN (SELECT em_id FROM ({{device_type_cohort}})
                INTERSECT SELECT em_id FROM ({{disconnect_streak_job}}) WHERE em_id IS NOT NULL)

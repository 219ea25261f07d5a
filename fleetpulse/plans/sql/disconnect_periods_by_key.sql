-- Outage periods keyed by the emid copy of the gateway id.
SELECT message_type, em_id AS emid, to_timestamp, from_timestamp, eventdate, prior_message_type,
       earliest_selfhb_timestamp, latest_timestamp, latest_selfhb_timestamp, self_hb_diff, any_hb_diff,
       disconnect_hb_diff
FROM ({{disconnect_periods}})

-- Daily outage totals per gateway and message type over the outage periods.
SELECT em_id, message_type, eventdate, count(*) AS periods,
       coalesce(sum(self_hb_diff), 0)::BIGINT AS outage_seconds, max(self_hb_diff) AS longest_seconds
FROM ({{disconnect_periods}}) GROUP BY 1, 2, 3

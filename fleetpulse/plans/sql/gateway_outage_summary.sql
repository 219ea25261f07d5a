-- Monthly outages of each gateway's own heartbeat series; repeated beats count once.
SELECT em_id, substring(eventdate, 1, 7) AS month, count(*) AS outages,
       coalesce(sum(self_hb_diff), 0)::BIGINT AS outage_seconds, max(self_hb_diff) AS longest_seconds
FROM (SELECT DISTINCT em_id, eventdate, from_timestamp, to_timestamp, self_hb_diff
      FROM ({{disconnect_periods}}) WHERE message_type = 'edge_heartbeat' AND self_hb_diff > 28800)
GROUP BY 1, 2

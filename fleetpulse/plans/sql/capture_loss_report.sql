-- Gaps in each hub partition's sequence numbers, counted for the hour of the later record.
SELECT hub_partition, blob_hour, count(*) AS records, min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
       sum(loss)::BIGINT AS lost
FROM (SELECT *, coalesce(greatest(sequence_number - lag(sequence_number) OVER (PARTITION BY hub_partition ORDER BY sequence_number) - 1, 0), 0) AS loss
      FROM capture_records)
GROUP BY 1, 2

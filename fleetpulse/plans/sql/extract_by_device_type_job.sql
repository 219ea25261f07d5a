-- Heartbeats of 'OVN-' cohort gateways filed under 2025-10-10 to 2025-10-12.
SELECT h.*, replace(substring(h.blob_hour, 1, 10), '/', '-') AS folder_date FROM heartbeats h
WHERE replace(substring(h.blob_hour, 1, 10), '/', '-') IN ('2025-10-10', '2025-10-11', '2025-10-12')
  AND h.em_id IN ({{device_type_cohort}})

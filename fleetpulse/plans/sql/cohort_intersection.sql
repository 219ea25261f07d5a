-- 'OVN-' cohort gateways that also had edge-only days on or after 2025-10-22.
SELECT em_id FROM ({{device_type_cohort}})
INTERSECT
SELECT DISTINCT em_id FROM ({{disconnect_streaks}}) WHERE em_id IS NOT NULL AND eventdate >= DATE '2025-10-22'

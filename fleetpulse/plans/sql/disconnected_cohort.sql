-- Gateways with at least one edge-only day (any streak length).
SELECT DISTINCT em_id FROM ({{disconnect_streaks}}) WHERE em_id IS NOT NULL

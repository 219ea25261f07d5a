-- Every heartbeat with a text copy of its gateway id.
SELECT *, em_id AS emid FROM heartbeats

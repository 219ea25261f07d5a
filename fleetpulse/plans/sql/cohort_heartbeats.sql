-- Every message of the gateways in the 'OVN-' device-type cohort.
SELECT * FROM heartbeats WHERE em_id IN (SELECT em_id FROM heartbeats
  WHERE message_type = 'device_heartbeat' AND starts_with(device_id, 'OVN-') AND em_id IS NOT NULL)

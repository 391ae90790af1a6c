SELECT raw_id AS id, reason FROM incident_classified WHERE reason IS NOT NULL

SELECT DISTINCT agency_id, incident_dt
FROM incident_facts
WHERE agency_id IS NOT NULL AND incident_dt IS NOT NULL

SELECT DISTINCT agency_id, incident_dt
FROM unit_runs
WHERE agency_id IS NOT NULL AND incident_dt IS NOT NULL

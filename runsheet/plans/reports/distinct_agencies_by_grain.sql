-- The exact figures that the agency sketches estimate.
SELECT ['county_year', 'county', 'year', 'all'][grouping(incident_county, incident_year) + 1]
    AS grain,
    incident_county, incident_year, count(*) AS incidents, count(DISTINCT agency_id) AS agencies
FROM (SELECT *, CAST(year(incident_dt) AS INTEGER) AS incident_year FROM incident_facts)
WHERE incident_county IS NOT NULL AND incident_year IS NOT NULL AND agency_id IS NOT NULL
GROUP BY CUBE (incident_county, incident_year)
HAVING count(*) > 0

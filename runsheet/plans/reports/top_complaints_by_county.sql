SELECT incident_county, CAST(year(incident_dt) AS INTEGER) AS incident_year,
    CAST(row_number() OVER (county_year ORDER BY count(*) DESC, chief_complaint_dispatch) AS INT)
        AS complaint_rank,
    chief_complaint_dispatch, count(*) AS incidents,
    count(*) / sum(count(*)) OVER county_year AS county_share
FROM incident_facts
WHERE incident_county IS NOT NULL AND incident_dt IS NOT NULL
    AND chief_complaint_dispatch IS NOT NULL
GROUP BY incident_county, incident_year, chief_complaint_dispatch
WINDOW county_year AS (PARTITION BY incident_county, incident_year)
QUALIFY complaint_rank <= 5

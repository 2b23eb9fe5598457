-- uses: calendar_days
WITH placed AS (
    SELECT incident_county, incident_dt, provider_to_scene_mins
    FROM incident_facts JOIN calendar_days ON incident_dt = full_date
    WHERE incident_county IS NOT NULL
),
spans AS (
    SELECT incident_county, min(incident_dt) AS first_day, max(incident_dt) AS last_day
    FROM placed
    GROUP BY ALL
)
SELECT s.incident_county, full_date,
    count(*) FILTER (incident_dt = full_date) AS incidents,
    count(*) FILTER (incident_dt > full_date - 7) AS incidents_7d,
    count(incident_dt) AS incidents_28d,
    avg(provider_to_scene_mins) AS mean_scene_28d
FROM spans s
JOIN calendar_days ON full_date BETWEEN first_day AND last_day
LEFT JOIN placed p
    ON p.incident_county = s.incident_county AND incident_dt BETWEEN full_date - 27 AND full_date
GROUP BY s.incident_county, full_date

-- uses: calendar_days
WITH placed AS (
    SELECT incident_county, incident_dt, day_of_week, provider_to_scene_mins
    FROM incident_facts JOIN calendar_days ON incident_dt = full_date
    WHERE incident_county IS NOT NULL
),
weekdays AS (
    SELECT day_of_week, is_weekend, count(*) FILTER (
        full_date BETWEEN (SELECT min(incident_dt) FROM placed)
            AND (SELECT max(incident_dt) FROM placed)
    ) AS days
    FROM calendar_days
    GROUP BY day_of_week, is_weekend
),
grid AS (
    SELECT incident_county, CAST(unnest(range(1, 8)) AS TINYINT) AS day_of_week
    FROM (SELECT DISTINCT incident_county FROM placed)
)
SELECT incident_county, day_of_week, is_weekend, count(incident_dt) AS incidents,
    days AS calendar_days, count(incident_dt) / nullif(days, 0) AS incidents_per_day,
    avg(provider_to_scene_mins) AS mean_scene_mins
FROM grid JOIN weekdays USING (day_of_week) LEFT JOIN placed USING (incident_county, day_of_week)
GROUP BY incident_county, day_of_week, is_weekend, days

-- uses: calendar_days
WITH monthly AS (
    SELECT year, month, count(*) AS incidents,
        count(provider_to_scene_mins) AS scene_timed,
        count(provider_to_destination_mins) AS destination_timed,
        avg(provider_to_scene_mins) AS mean_scene_mins,
        avg(provider_to_destination_mins) AS mean_destination_mins
    FROM incident_facts JOIN calendar_days ON incident_dt = full_date
    GROUP BY ALL
)
SELECT m.*, b.incidents AS incidents_year_before, b.mean_scene_mins AS mean_scene_year_before
FROM monthly m LEFT JOIN monthly b ON b.year = m.year - 1 AND b.month = m.month

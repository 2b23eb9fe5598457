-- uses: valid_rows, calendar_days
SELECT incident_county, year, count(*) AS incidents, count(provider_to_scene_mins) AS timed,
    avg(provider_to_scene_mins) AS mean_scene_mins
FROM valid_rows LEFT JOIN calendar_days ON incident_dt = full_date
GROUP BY ALL

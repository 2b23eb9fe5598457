-- uses: calendar_days
SELECT c.*, count(incident_key) AS incidents, avg(provider_to_scene_mins) AS mean_scene_mins
FROM calendar_days c LEFT JOIN incident_facts ON incident_dt = full_date
GROUP BY ALL

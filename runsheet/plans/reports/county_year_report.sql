-- uses: calendar_days
SELECT incident_county, year, count(*) AS incidents,
    count(*) FILTER (injury_flg = 'YES') AS injuries,
    count(patient_arrived_destination_dt) AS transports,
    count(DISTINCT agency_id) AS agencies,
    avg(provider_to_scene_mins) AS mean_scene_mins,
    avg(provider_to_destination_mins) AS mean_destination_mins,
    count(*) / sum(count(*)) OVER (PARTITION BY year) AS year_share
FROM incident_facts LEFT JOIN calendar_days ON incident_dt = full_date
GROUP BY incident_county, year

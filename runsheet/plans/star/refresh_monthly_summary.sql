SELECT upper(r.incident_county) AS incident_county,
    CAST(date_trunc('month', incident_dt) AS DATE) AS month_start,
    count(*) AS incidents,
    count(*) FILTER (provider_to_scene_mins >= 0) AS timed,
    avg(provider_to_scene_mins) FILTER (provider_to_scene_mins >= 0) AS mean_scene_mins,
    max(provider_to_scene_mins) FILTER (provider_to_scene_mins >= 0) AS max_scene_mins,
    max(etl_batch_id) AS last_batch_id
FROM (SELECT * FROM incident_facts UNION ALL BY NAME SELECT * FROM staged_runs) r
WHERE incident_dt IS NOT NULL AND r.incident_county IS NOT NULL
GROUP BY 1, 2

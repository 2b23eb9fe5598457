SELECT p.* EXCLUDE (effective_from, effective_to), count(*) AS incidents,
    count(provider_to_scene_mins) AS timed,
    avg(provider_to_scene_mins) AS mean_scene_mins,
    avg(provider_to_destination_mins) AS mean_destination_mins,
    avg(CAST(provider_to_scene_mins <= 8 AS INTEGER)) AS on_time_share
FROM incident_facts f LEFT JOIN dim_provider p ON p.provider_key = f.provider_key
GROUP BY ALL

WITH changes AS (
    SELECT version_key, agency_id, effective_from AS change_date,
        lag(provider_type_service_level)
            OVER (PARTITION BY agency_id ORDER BY effective_from, version_key) AS old_level,
        provider_type_service_level AS new_level
    FROM agency_versions
    QUALIFY lower(old_level) <> lower(new_level)
)
SELECT c.*,
    count(provider_to_scene_mins) FILTER (incident_dt < change_date) AS runs_before,
    count(provider_to_scene_mins) FILTER (incident_dt >= change_date) AS runs_after,
    avg(provider_to_scene_mins) FILTER (incident_dt < change_date) AS mean_before,
    avg(provider_to_scene_mins) FILTER (incident_dt >= change_date) AS mean_after
FROM changes c
LEFT JOIN incident_facts f
    ON f.agency_id = c.agency_id AND incident_dt BETWEEN change_date - 180 AND change_date + 179
GROUP BY ALL

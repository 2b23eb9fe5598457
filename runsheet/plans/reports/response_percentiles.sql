WITH sorted AS (
    SELECT incident_county, provider_type_service_level, count(*) AS timed,
        list(provider_to_scene_mins ORDER BY provider_to_scene_mins) AS mins
    FROM incident_facts
    WHERE provider_to_scene_mins IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE mins, mins[(timed * 50 + 99) // 100] AS p50_mins,
    mins[(timed * 90 + 99) // 100] AS p90_mins, mins[(timed * 99 + 99) // 100] AS p99_mins,
    mins[timed] AS max_mins
FROM sorted

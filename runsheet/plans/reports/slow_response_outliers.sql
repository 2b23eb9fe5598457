WITH quartiles AS (
    SELECT incident_county,
        list(CAST(provider_to_scene_mins AS INTEGER) ORDER BY provider_to_scene_mins) AS mins,
        mins[(count(*) + 3) // 4] AS q1, mins[(3 * count(*) + 3) // 4] AS q3
    FROM incident_facts
    WHERE provider_to_scene_mins IS NOT NULL
    GROUP BY incident_county
)
SELECT incident_key, incident_county, provider_to_scene_mins, q3 + 3 * (q3 - q1) AS fence_mins
FROM incident_facts JOIN quartiles USING (incident_county)
WHERE provider_to_scene_mins > fence_mins

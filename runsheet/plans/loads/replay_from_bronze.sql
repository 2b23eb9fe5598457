-- uses: passing_rows
SELECT etl_batch_id, CAST(year(incident_dt) AS INTEGER) AS incident_year,
    count(*) FILTER (incident_dt >= DATE '2024-06-01') AS facts_before,
    count(*) AS facts_after,
    CAST(sum(provider_to_scene_mins) AS BIGINT) AS scene_mins
FROM passing_rows
GROUP BY ALL

WITH spread AS (
    SELECT *, incident_dt - CAST(unnest(range(28)) AS INTEGER) AS window_start FROM incident_facts
)
SELECT incident_county, window_start, count(*) AS incidents,
    count(*) FILTER (upper(naloxone_given_flg) IN ('YES', 'Y')) AS naloxone_runs,
    avg(provider_to_scene_mins) AS mean_scene_mins
FROM spread
WHERE incident_county IS NOT NULL AND isodow(window_start) = 1
GROUP BY ALL

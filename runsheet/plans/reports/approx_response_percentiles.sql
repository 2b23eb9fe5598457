WITH sorted AS (
    SELECT incident_county, CAST(year(incident_dt) AS INTEGER) AS incident_year, measure,
        count(*) AS timed, list(mins ORDER BY mins) AS minutes
    FROM incident_facts UNPIVOT (mins FOR measure IN (COLUMNS('_mins$')))
    WHERE incident_county IS NOT NULL AND incident_dt IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE minutes,
    minutes[(timed + 1) // 2] AS p50_mins, minutes[(9 * timed + 9) // 10] AS p90_mins
FROM sorted

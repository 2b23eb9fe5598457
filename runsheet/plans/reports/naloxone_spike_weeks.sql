WITH weekly AS (
    SELECT incident_county, CAST(date_trunc('week', incident_dt) AS DATE) AS week_start,
        count(*) AS incidents,
        count(*) FILTER (upper(naloxone_given_flg) IN ('YES', 'Y')) AS naloxone_runs
    FROM incident_facts
    WHERE incident_county IS NOT NULL AND incident_dt IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT w.*, CAST(coalesce(sum(p.naloxone_runs), 0) AS BIGINT) AS prior_runs
    FROM weekly w
    LEFT JOIN weekly p ON p.incident_county = w.incident_county
        AND p.week_start BETWEEN w.week_start - 56 AND w.week_start - 7
    WHERE w.naloxone_runs > 0
    GROUP BY ALL
)
SELECT *, naloxone_runs >= 3 AND naloxone_runs > 2 * prior_runs / 8 AS is_spike FROM compared

WITH answers AS (
    SELECT incident_county, CAST(date_trunc('quarter', incident_dt) AS DATE) AS quarter_start,
        flag_name,
        CASE WHEN upper(flag) IN ('YES', 'Y') THEN 1 WHEN upper(flag) IN ('NO', 'N') THEN 0 END
            AS yes
    FROM incident_facts UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (COLUMNS('_flg$')))
    WHERE incident_dt IS NOT NULL
)
SELECT incident_county, quarter_start, flag_name, count(*) FILTER (yes = 1) AS yes_count,
    count(*) FILTER (yes = 0) AS no_count, count(*) FILTER (yes IS NULL) AS unknown_count,
    avg(yes) AS yes_rate
FROM answers
GROUP BY ALL

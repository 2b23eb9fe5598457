WITH dated AS (
    SELECT etl_batch_id, incident_dt,
        CAST(CAST(etl_loaded_at AS DATE) - incident_dt AS INTEGER) AS lag_days,
        (SELECT max(e.incident_dt) FROM incident_facts e WHERE e.etl_batch_id < f.etl_batch_id)
            AS prior_mark
    FROM incident_facts f
    WHERE incident_dt IS NOT NULL
)
SELECT etl_batch_id, count(*) AS facts,
    list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
    max(lag_days) AS max_lag_days, prior_mark,
    count(*) FILTER (incident_dt < prior_mark) AS behind_mark
FROM dated
GROUP BY etl_batch_id, prior_mark

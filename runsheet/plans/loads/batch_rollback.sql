WITH stored AS (
    SELECT 'bronze' AS layer, etl_batch_id FROM run_feed
    UNION ALL SELECT 'silver', etl_batch_id FROM staged_runs
    UNION ALL SELECT 'fact', etl_batch_id FROM incident_facts
)
SELECT layer, etl_batch_id, count(*) AS rows_before,
    count(*) FILTER (rollback_requested IS NOT TRUE) AS rows_after
FROM stored LEFT JOIN load_batches USING (etl_batch_id)
GROUP BY ALL

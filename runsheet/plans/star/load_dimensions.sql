-- uses: recent_staged_rows as gold_rows, merged_geography, merged_complaints, merged_providers
WITH members (name, added_by_batch) AS (
    SELECT 'calendar', (SELECT min(etl_batch_id) FROM staged_runs) FROM range(4018)
    UNION ALL SELECT 'geography', added_by_batch FROM merged_geography
    UNION ALL SELECT 'complaint', added_by_batch FROM merged_complaints
    UNION ALL SELECT 'provider', added_by_batch FROM merged_providers
),
steps AS (
    SELECT etl_batch_id, unnest(['calendar', 'geography', 'complaint', 'provider']) AS dimension
    FROM (SELECT DISTINCT etl_batch_id FROM staged_runs)
)
SELECT etl_batch_id, dimension,
    count(name) FILTER (added_by_batch = etl_batch_id) AS inserted,
    count(name) FILTER (added_by_batch IS NULL OR added_by_batch <= etl_batch_id) AS members_after
FROM steps LEFT JOIN members ON name = dimension
GROUP BY etl_batch_id, dimension

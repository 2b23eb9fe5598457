-- uses: quality_gate, gate_offending_rows, rescued_rows as gold_rows, merged_geography
WITH failed AS (
    SELECT etl_batch_id AS batch, string_agg(check_name, ',' ORDER BY check_name) AS failed_checks
    FROM quality_gate
    WHERE status = 'FAIL'
    GROUP BY ALL
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM gate_offending_rows WHERE etl_batch_id = batch) AS quarantined,
        (SELECT count(*) FROM gold_rows WHERE etl_batch_id = batch) AS restaged,
        (SELECT count(*) FROM merged_geography WHERE added_by_batch = batch) AS new_counties
    FROM failed
)
SELECT batch AS etl_batch_id, failed_checks, quarantined, restaged,
    CASE WHEN restaged > 0 THEN 'SUCCESS' ELSE 'FAILED' END AS status,
    restaged AS loaded, new_counties
FROM counted

-- uses: gate_counts
WITH observed AS (
    SELECT etl_batch_id, check_name,
        CASE check_name WHEN 'null_complaint_dispatch' THEN 'WARN' ELSE 'HARD' END AS severity,
        coalesce(n, 0) AS observed
    FROM (
        SELECT * FROM (SELECT etl_batch_id FROM load_batches WHERE phase = 'staged')
        LEFT JOIN gate_counts USING (etl_batch_id)
    )
    UNPIVOT INCLUDE NULLS (n FOR check_name IN (COLUMNS(* EXCLUDE etl_batch_id)))
),
rated AS (
    SELECT *, CASE
        WHEN (observed > 0) = (check_name = 'row_count') THEN 'PASS'
        WHEN severity = 'HARD' THEN 'FAIL'
        ELSE 'WARN'
    END AS status
    FROM observed
)
SELECT *, bool_and(status <> 'FAIL') OVER (PARTITION BY etl_batch_id) AS batch_passed FROM rated

-- uses: received_batches
WITH sent AS (
    SELECT *,
        lead(etl_batch_id) OVER (PARTITION BY source_file ORDER BY etl_batch_id) AS replaced_by
    FROM received_batches
)
SELECT etl_batch_id, source_file, replaced_by,
    CASE WHEN replaced_by IS NULL THEN staged_raw ELSE 0 END AS bronze_rows,
    CASE WHEN replaced_by IS NULL THEN staged_clean ELSE 0 END AS silver_rows,
    CASE WHEN replaced_by IS NULL AND passed THEN staged_clean ELSE 0 END AS fact_rows
FROM sent

-- What a sound warehouse holds after an incremental load.
-- uses: received_batches, recent_passing_rows
SELECT etl_batch_id, status, staged_raw AS bronze_rows, staged_clean AS silver_rows,
    rejected AS set_aside_rows, coalesce(due, 0) AS due_rows, due_rows AS fact_rows,
    TRUE AS staging_balances, TRUE AS facts_match
FROM received_batches
LEFT JOIN (SELECT etl_batch_id, count(*) AS due FROM recent_passing_rows GROUP BY ALL)
    USING (etl_batch_id)

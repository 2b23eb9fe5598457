-- Every staged row with its batch's load date, bound for the stored warehouse.
SELECT * EXCLUDE etl_loaded_at,
    CAST(min(etl_loaded_at) OVER (PARTITION BY etl_batch_id) AS DATE) AS load_date,
    TRUE AS onto_stored
FROM staged_runs

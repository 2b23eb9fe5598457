-- The audit columns of each listed batch.
SELECT etl_batch_id,
    TRY_CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '(19|20)\d\d') AS SMALLINT)
        AS source_year,
    source_file,
    started_at AS etl_loaded_at
FROM load_batches

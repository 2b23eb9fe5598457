-- What an unbroken load stores.
-- uses: received_batches, passing_rows as gold_rows
-- uses: merged_geography, merged_complaints, merged_providers
SELECT etl_batch_id, status, staged_raw AS bronze_rows, staged_clean AS silver_rows,
    rejected AS reject_rows,
    CASE WHEN passed THEN staged_clean ELSE 0 END AS fact_rows,
    (SELECT count(*) FROM merged_geography WHERE added_by_batch = etl_batch_id) AS new_counties,
    (SELECT count(*) FROM merged_complaints WHERE added_by_batch = etl_batch_id) AS new_complaints,
    (SELECT count(*) FROM merged_providers WHERE added_by_batch = etl_batch_id) AS new_providers
FROM received_batches

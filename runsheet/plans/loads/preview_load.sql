-- Every column but the text that explains a failure.
-- uses: received_batches, bounded_passing_rows as gold_rows
-- uses: merged_geography, merged_complaints, merged_providers
SELECT etl_batch_id, status,
    CASE WHEN NOT staged THEN 'intake' WHEN NOT passed THEN 'gate' END AS failed_at,
    extracted, extracted - valid AS invalid,
    (SELECT count(*) FROM gold_rows g WHERE g.etl_batch_id = b.etl_batch_id) AS new_facts,
    (SELECT count(*) FROM merged_geography WHERE added_by_batch = etl_batch_id) AS new_counties,
    (SELECT count(*) FROM merged_complaints WHERE added_by_batch = etl_batch_id) AS new_complaints,
    (SELECT count(*) FROM merged_providers WHERE added_by_batch = etl_batch_id) AS new_providers
FROM received_batches b

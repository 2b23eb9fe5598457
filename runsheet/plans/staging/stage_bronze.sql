-- uses: batch_provenance
SELECT * FROM run_feed LEFT JOIN batch_provenance USING (etl_batch_id)

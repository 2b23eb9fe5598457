-- uses: valid_rows, batch_provenance
SELECT * FROM valid_rows LEFT JOIN batch_provenance USING (etl_batch_id)

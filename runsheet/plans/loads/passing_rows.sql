-- The valid rows of the received batches that pass the gate, bound for an empty warehouse.
-- uses: valid_rows, received_batches
SELECT v.*, CAST(started_at AS DATE) AS load_date, FALSE AS onto_stored
FROM valid_rows v JOIN received_batches USING (etl_batch_id)
WHERE passed

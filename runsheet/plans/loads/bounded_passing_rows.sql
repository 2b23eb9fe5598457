-- The passing rows within their own batch's bound, to be merged into the stored dimensions.
-- uses: passing_rows
SELECT r.* REPLACE (TRUE AS onto_stored)
FROM passing_rows r JOIN load_batches USING (etl_batch_id)
WHERE load_mode IS DISTINCT FROM 'incremental' OR from_date IS NULL OR incident_dt >= from_date

-- The staged rows that pass the gate and lie within their own batch's bound.
-- uses: dated_staged_rows, quality_gate
SELECT s.*
FROM dated_staged_rows s JOIN load_batches b USING (etl_batch_id)
WHERE etl_batch_id IN (SELECT g.etl_batch_id FROM quality_gate g WHERE batch_passed)
    AND (load_mode IS DISTINCT FROM 'incremental' OR from_date IS NULL OR incident_dt >= from_date)

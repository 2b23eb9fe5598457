-- The runs that reach the facts of each environment, without keys and members.
-- uses: passing_rows
SELECT coalesce(environment, 'dev') AS environment, r.* EXCLUDE (load_date, onto_stored)
FROM passing_rows r JOIN load_batches b USING (etl_batch_id)
WHERE coalesce(b.environment, 'dev') IN ('dev', 'test', 'prod')
    AND (load_mode IS DISTINCT FROM 'incremental' OR from_date IS NULL OR incident_dt >= from_date)

-- uses: received_batches, passing_rows, batch_provenance
WITH runs AS (
    SELECT * REPLACE (coalesce(environment, 'dev') AS environment) FROM received_batches
),
known AS (SELECT * FROM runs WHERE environment IN ('dev', 'test', 'prod')),
facts AS (
    SELECT etl_batch_id, environment, incident_county
    FROM passing_rows JOIN known USING (etl_batch_id)
    WHERE load_mode IS DISTINCT FROM 'incremental' OR from_date IS NULL OR incident_dt >= from_date
)
SELECT r.etl_batch_id, r.environment, source_year,
    coalesce(k.status, 'FAILED') AS status,
    coalesce(k.extracted, 0) AS extracted,
    coalesce(k.staged_raw, 0) AS staged_raw,
    coalesce(k.staged_clean, 0) AS staged_clean,
    coalesce(k.rejected, 0) AS rejected,
    (SELECT count(*) FROM facts f WHERE f.etl_batch_id = r.etl_batch_id) AS loaded,
    (
        SELECT count(DISTINCT lower(incident_county)) FROM facts f
        WHERE f.environment = r.environment AND f.etl_batch_id <= r.etl_batch_id
    ) AS counties
FROM runs r JOIN batch_provenance USING (etl_batch_id) LEFT JOIN known k USING (etl_batch_id)

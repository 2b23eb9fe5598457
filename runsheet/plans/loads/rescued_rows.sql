-- The rows of the batches that fail the gate, less those that make them fail.
-- uses: quality_gate, gate_offending_rows
SELECT *, TRUE AS onto_stored
FROM (
    SELECT * EXCLUDE etl_loaded_at FROM staged_runs
    WHERE etl_batch_id IN (SELECT g.etl_batch_id FROM quality_gate g WHERE NOT batch_passed)
    EXCEPT ALL
    SELECT * EXCLUDE failed_checks FROM gate_offending_rows
)

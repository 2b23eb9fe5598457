-- What becomes of each received batch: whether it is staged, its row counts and its verdict.
-- uses: valid_rows, width_violations
WITH counted AS (
    SELECT b.*,
        etl_batch_id NOT IN (SELECT w.etl_batch_id FROM width_violations w) AS staged,
        (SELECT count(*) FROM run_feed r WHERE r.etl_batch_id = b.etl_batch_id) AS extracted,
        (SELECT count(*) FROM valid_rows v WHERE v.etl_batch_id = b.etl_batch_id) AS valid,
        EXISTS (
            SELECT * FROM valid_rows v
            WHERE v.etl_batch_id = b.etl_batch_id AND (
                incident_dt > CAST(started_at AS DATE) OR injury_flg NOT IN ('YES', 'NO', 'UNKNOWN')
            )
        ) AS offends
    FROM load_batches b
    WHERE phase = 'received'
)
SELECT *,
    CASE WHEN staged THEN extracted ELSE 0 END AS staged_raw,
    CASE WHEN staged THEN valid ELSE 0 END AS staged_clean,
    staged_raw - staged_clean AS rejected,
    staged_clean > 0 AND NOT offends AS passed,
    CASE WHEN passed THEN 'SUCCESS' ELSE 'FAILED' END AS status
FROM counted

-- What loading does with each file, given the files as received batches and their records as feed.
-- uses: received_batches, batch_provenance, passing_rows
SELECT etl_batch_id AS file_id, b.source_file, source_year,
    CASE WHEN staged THEN status ELSE 'REFUSED' END AS status,
    staged_raw, staged_clean, rejected, CASE WHEN passed THEN staged_clean ELSE 0 END AS loaded,
    (
        SELECT count(*) FROM passing_rows r
        WHERE r.etl_batch_id = b.etl_batch_id AND year(incident_dt) <> source_year
    ) AS other_year
FROM received_batches b JOIN batch_provenance USING (etl_batch_id)

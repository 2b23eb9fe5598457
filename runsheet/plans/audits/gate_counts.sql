-- The gate's eight counts for every batch that has staged rows.
-- uses: checked_rows
SELECT etl_batch_id, count(*) AS row_count,
    count(nullif(COLUMNS('^(null|neg|future|invalid)_.*'), FALSE)) AS "\0"
FROM checked_rows
GROUP BY etl_batch_id

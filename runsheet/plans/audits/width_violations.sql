-- uses: feed_values
WITH measured AS (
    SELECT etl_batch_id, column_name, length(raw_value) AS width, CASE
        WHEN NOT is_text THEN 50
        WHEN column_name = 'incident_county' THEN 100
        WHEN column_name LIKE 'chief_complaint%' OR column_name LIKE 'disposition%' THEN 500
        WHEN column_name IN ('primary_symptom', 'provider_impression_primary') THEN 1000
        WHEN column_name LIKE '%_flg' THEN 20
        ELSE 200
    END AS max_width
    FROM feed_values
)
SELECT etl_batch_id, column_name, max_width, count(*) AS violations,
    CAST(max(width) AS INTEGER) AS longest
FROM measured
WHERE width > max_width
GROUP BY ALL

-- uses: feed_values
SELECT column_name, raw_value, outcome, CAST(clean_value AS DATE) AS parsed_date,
    count(*) AS row_count
FROM feed_values
WHERE column_name LIKE '%_dt'
GROUP BY ALL

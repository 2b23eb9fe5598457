-- uses: feed_values
SELECT column_name, raw_value, outcome, CAST(clean_value AS SMALLINT) AS whole_minutes,
    count(*) AS row_count
FROM feed_values
WHERE column_name LIKE '%_mins'
GROUP BY ALL

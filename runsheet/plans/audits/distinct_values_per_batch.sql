-- The exact figures that the sketched profile estimates.
-- uses: feed_values
SELECT etl_batch_id, column_name, count(text) AS filled_count,
    count(DISTINCT lower(text)) AS distinct_count
FROM feed_values
GROUP BY ALL

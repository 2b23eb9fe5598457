-- uses: feed_values
SELECT column_name, count(row_id) AS row_count,
    count(row_id) - count(raw_value) AS null_count,
    count(raw_value) - count(text) AS blank_count,
    count(text) AS filled_count,
    count(text) / nullif(count(row_id), 0) AS fill_rate,
    count(DISTINCT lower(text)) AS distinct_count,
    CAST(max(length(raw_value)) AS INTEGER) AS max_length
FROM (SELECT column_name FROM (DESCRIBE run_feed) WHERE column_name <> 'etl_batch_id')
LEFT JOIN feed_values USING (column_name)
GROUP BY column_name

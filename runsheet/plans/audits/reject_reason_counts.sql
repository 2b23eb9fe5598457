-- uses: broken_rules
SELECT etl_batch_id, reject_reason, count(*) AS violations,
    count(*) FILTER (is_first) AS rejected,
    count(*) FILTER (is_first) / any_value(batch_rows) AS rejected_share
FROM broken_rules
JOIN (SELECT etl_batch_id, count(*) AS batch_rows FROM run_feed GROUP BY ALL) USING (etl_batch_id)
GROUP BY etl_batch_id, reject_reason

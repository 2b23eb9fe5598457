-- uses: feed_values
SELECT column_name, clean_value,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, clean_value) AS INT)
        AS value_rank,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share,
    count(DISTINCT raw_value) AS spellings
FROM feed_values
WHERE is_text AND clean_value IS NOT NULL
GROUP BY column_name, clean_value
QUALIFY value_rank <= 20

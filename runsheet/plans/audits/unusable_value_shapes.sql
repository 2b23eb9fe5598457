-- uses: feed_values
WITH unusable AS (
    SELECT column_name, replace(outcome, 'missing', 'not_a_number') AS problem, text, count(*) AS n
    FROM feed_values
    WHERE NOT is_text AND text IS NOT NULL AND outcome <> 'ok'
    GROUP BY ALL
)
SELECT column_name, problem,
    regexp_replace(regexp_replace(text, '\pL', 'a', 'g'), '\d', '9', 'g') AS shape,
    CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_values,
    first(text ORDER BY n DESC, text) AS example
FROM unusable
GROUP BY ALL

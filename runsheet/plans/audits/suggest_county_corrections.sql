-- uses: feed_values
-- levenshtein counts bytes, so each pair is respelled with one byte per distinct character first.
WITH unknown AS (
    SELECT clean_value AS incident_county, count(*) AS row_count
    FROM feed_values
    WHERE column_name = 'incident_county' AND clean_value IS NOT NULL
        AND clean_value NOT IN (SELECT upper(g.incident_county) FROM dim_geography g)
    GROUP BY ALL
),
pairs AS (
    SELECT u.incident_county, geography_key, g.incident_county AS suggested_county,
        string_split(u.incident_county, '') AS ours,
        string_split(upper(g.incident_county), '') AS theirs,
        list_sort(list_distinct(ours || theirs)) AS letters
    FROM unknown u
    JOIN dim_geography g ON abs(length(u.incident_county) - length(g.incident_county)) <= 2
),
nearest AS (
    SELECT incident_county, geography_key, suggested_county, CAST(levenshtein(
        array_to_string([chr(list_position(letters, c)) FOR c IN ours IF c <> ''], ''),
        array_to_string([chr(list_position(letters, c)) FOR c IN theirs IF c <> ''], '')
    ) AS INTEGER) AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY incident_county ORDER BY distance, geography_key) = 1
)
SELECT * FROM unknown LEFT JOIN nearest USING (incident_county)

WITH RECURSIVE cleaned (corrected_at, correction_id, old_county, new_county) AS (
    SELECT corrected_at, correction_id, upper(regexp_replace(
        COLUMNS('_county$'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
    FROM county_corrections
),
links AS (
    SELECT old_county, new_county FROM cleaned
    WHERE old_county <> '' AND new_county <> ''
    QUALIFY old_county <> new_county AND row_number()
        OVER (PARTITION BY old_county ORDER BY corrected_at DESC, correction_id DESC) = 1
),
walks (old_county, final_county, hops) AS (
    SELECT old_county, new_county, 1 FROM links
    UNION ALL
    SELECT w.old_county, l.new_county, hops + 1
    FROM walks w JOIN links l ON l.old_county = w.final_county
    WHERE hops < (SELECT count(*) FROM links)
)
SELECT old_county, final_county, hops, hops IS NULL AS loops
FROM links
LEFT JOIN (SELECT * FROM walks WHERE final_county NOT IN (SELECT l.old_county FROM links l))
    USING (old_county)

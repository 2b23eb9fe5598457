-- The notices that name an agency and a date, with their level standardized.
WITH stripped AS (
    SELECT change_id, agency_id, change_date, regexp_replace(provider_type_service_level,
        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS text
    FROM agency_changes
    WHERE agency_id IS NOT NULL AND change_date IS NOT NULL
)
SELECT * EXCLUDE text, CASE
    WHEN coalesce(text, '') = '' THEN 'NOT RECORDED'
    WHEN regexp_matches(text, '[\t-\r\x1c-\x1f\x85\p{Z}]') THEN lower(text)
    ELSE upper(text)
END AS level
FROM stripped

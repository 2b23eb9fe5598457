-- One row per feed row and field: the value as delivered, stripped and cleaned, with its outcome.
WITH cells AS (
    SELECT *, nullif(regexp_replace(
        raw_value, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'), '') AS text
    FROM (SELECT row_number() OVER () AS row_id, * FROM run_feed)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, etl_batch_id))))
),
parsed AS (
    SELECT *,
        nullif(greatest(CAST(CASE
            WHEN column_name NOT LIKE '%_dt' THEN NULL
            WHEN text SIMILAR TO
                    '\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?Z?)?'
                AND text NOT LIKE '% %Z'
                THEN try_strptime(regexp_extract(text, '^[\d-]+'), '%Y-%m-%d')
            WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?'
                THEN try_strptime(split_part(text, ' ', 1), '%m/%d/%Y')
            WHEN text SIMILAR TO '\d{4}/\d\d?/\d\d?' THEN try_strptime(text, '%Y/%m/%d')
            WHEN text SIMILAR TO '\d{8}' THEN try_strptime(text, '%Y%m%d')
        END AS DATE), DATE '0001-01-01' - 1), DATE '0001-01-01' - 1) AS day,
        CASE WHEN column_name LIKE '%_mins'
            AND text SIMILAR TO '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)'
            THEN CAST(text AS DOUBLE)
        END AS number
    FROM cells
),
judged AS (
    SELECT *, CASE
        WHEN column_name LIKE '%_mins' THEN CASE
            WHEN number IS NULL THEN 'missing'
            WHEN number < 0 THEN 'negative'
            WHEN number > 32767 THEN 'overflow'
            WHEN number <> floor(number) THEN 'fraction'
            ELSE 'ok' END
        WHEN text IS NULL THEN 'missing'
        WHEN column_name LIKE '%_dt' AND day IS NULL THEN 'unparseable'
        ELSE 'ok'
    END AS outcome
    FROM parsed
)
SELECT row_id, etl_batch_id, column_name, raw_value, text, outcome,
    column_name NOT SIMILAR TO '.*_(dt|mins)' AS is_text,
    CASE
        WHEN column_name = 'provider_type_service_level' AND text IS NULL THEN 'NOT RECORDED'
        WHEN outcome <> 'ok' THEN NULL
        WHEN day IS NOT NULL THEN CAST(day AS VARCHAR)
        WHEN number IS NOT NULL THEN CAST(CAST(number AS SMALLINT) AS VARCHAR)
        WHEN column_name = 'incident_county' OR column_name LIKE '%_flg' THEN upper(text)
        WHEN regexp_matches(text, '[\t-\r\x1c-\x1f\x85\p{Z}]') THEN lower(text)
        ELSE upper(text)
    END AS clean_value
FROM judged

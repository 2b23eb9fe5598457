-- The revised dimension, without the inserted members' keys.
WITH stripped AS (
    SELECT revised_at, revision_id, nullif(regexp_replace(
        COLUMNS('chief_.*'), '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'
    ), '') AS "\0"
    FROM complaint_revisions
),
cased (revised_at, revision_id, complaint, place) AS (
    SELECT revised_at, revision_id, CASE
        WHEN regexp_matches(COLUMNS('chief_.*'), '[\t-\r\x1c-\x1f\x85\p{Z}]')
        THEN lower(COLUMNS('chief_.*'))
        ELSE upper(COLUMNS('chief_.*'))
    END
    FROM stripped
),
latest AS (
    SELECT * FROM cased
    WHERE complaint IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY lower(complaint) ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT coalesce(d.chief_complaint_dispatch, complaint) AS chief_complaint_dispatch,
    CASE WHEN complaint IS NULL THEN d.chief_complaint_anatomic_loc ELSE place END
        AS chief_complaint_anatomic_loc,
    complaint_key AS stored_key,
    CASE
        WHEN complaint_key IS NULL THEN 'inserted'
        WHEN complaint IS NOT NULL AND place IS DISTINCT FROM d.chief_complaint_anatomic_loc
            THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM dim_complaint d FULL JOIN latest ON lower(d.chief_complaint_dispatch) = lower(complaint)

-- The complaint dimension after merging gold_rows, without the new members' keys.
WITH stored AS (
    SELECT * FROM dim_complaint WHERE NOT EXISTS (SELECT * FROM gold_rows WHERE NOT onto_stored)
),
first_rows AS (
    SELECT *, lower(chief_complaint_dispatch) AS complaint FROM gold_rows
    WHERE complaint IS NOT NULL
        AND complaint NOT IN (SELECT lower(s.chief_complaint_dispatch) FROM stored s)
    QUALIFY etl_batch_id = min(etl_batch_id) OVER (PARTITION BY complaint)
)
SELECT * EXCLUDE complaint_key, complaint_key AS stored_key, NULL AS added_by_batch FROM stored
UNION ALL
SELECT min(chief_complaint_dispatch),
    first(chief_complaint_anatomic_loc
        ORDER BY lower(chief_complaint_anatomic_loc) NULLS LAST, chief_complaint_anatomic_loc),
    NULL, etl_batch_id
FROM first_rows
GROUP BY etl_batch_id, complaint

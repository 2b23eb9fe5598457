-- The history afterwards, without the new versions' keys.
-- uses: agreed_levels
WITH heads AS (
    SELECT agency_id, effective_from AS change_date, provider_type_service_level AS level,
        version_key
    FROM agency_versions
    WHERE is_current
    QUALIFY row_number()
        OVER (PARTITION BY agency_id ORDER BY effective_from DESC, version_key DESC) = 1
),
timeline AS (
    SELECT * FROM heads
    UNION ALL BY NAME
    SELECT * FROM agreed_levels n
    WHERE NOT EXISTS (
        SELECT * FROM heads h WHERE h.agency_id = n.agency_id AND h.change_date >= n.change_date
    )
),
openings AS (
    SELECT * FROM timeline
    QUALIFY lower(level)
        IS DISTINCT FROM lower(lag(level) OVER (PARTITION BY agency_id ORDER BY change_date))
),
spans AS (
    SELECT *, lead(change_date) OVER (PARTITION BY agency_id ORDER BY change_date) AS closed_on
    FROM openings
)
SELECT v.agency_id, provider_type_service_level, effective_from,
    coalesce(closed_on, v.effective_to) AS effective_to,
    v.is_current AND closed_on IS NULL AS is_current, version_key AS stored_key
FROM agency_versions v LEFT JOIN spans USING (version_key)
UNION ALL
SELECT agency_id, level, change_date, closed_on, closed_on IS NULL, NULL
FROM spans
WHERE version_key IS NULL

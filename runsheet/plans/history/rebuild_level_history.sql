-- uses: agreed_levels
WITH openings AS (
    SELECT * FROM agreed_levels
    QUALIFY lower(level)
        IS DISTINCT FROM lower(lag(level) OVER (PARTITION BY agency_id ORDER BY change_date))
)
SELECT agency_id, CAST(row_number() OVER in_time AS INTEGER) AS version_no,
    level AS provider_type_service_level, change_date AS effective_from,
    lead(change_date) OVER in_time AS effective_to, effective_to IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY agency_id ORDER BY change_date)

WITH versions AS (
    SELECT *, 1 = row_number()
        OVER (PARTITION BY agency_id ORDER BY effective_from, version_key) AS is_first
    FROM agency_versions
)
SELECT incident_key, version_key, v.provider_type_service_level AS certified_level,
    lower(v.provider_type_service_level) <> lower(f.provider_type_service_level) AS level_differs
FROM incident_facts f
LEFT JOIN versions v ON v.agency_id = f.agency_id AND incident_dt IS NOT NULL
    AND (is_first OR effective_from <= incident_dt)
    AND (effective_to IS NULL OR effective_to > incident_dt)
QUALIFY row_number()
    OVER (PARTITION BY incident_key ORDER BY effective_from DESC, version_key DESC) = 1

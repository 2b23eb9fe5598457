WITH keyed (constraint_name, held) AS (
    SELECT 'geography_key', list([geography_key::VARCHAR]) FROM dim_geography
    UNION ALL SELECT 'complaint_key', list([complaint_key::VARCHAR]) FROM dim_complaint
    UNION ALL SELECT 'provider_key', list([provider_key::VARCHAR]) FROM dim_provider
    UNION ALL SELECT 'incident_key', list([incident_key::VARCHAR]) FROM incident_facts
    UNION ALL SELECT 'geography_name', list([lower(incident_county)]) FROM dim_geography
    UNION ALL SELECT 'complaint_name', list([lower(chief_complaint_dispatch)]) FROM dim_complaint
    UNION ALL SELECT 'provider_current', list([
        lower(provider_type_structure), lower(provider_type_service),
        lower(provider_type_service_level)
    ]) FROM dim_provider WHERE is_current
    UNION ALL SELECT 'agency_current', list([agency_id::VARCHAR])
        FROM agency_versions WHERE is_current
)
SELECT constraint_name,
    coalesce(len(held), 0) AS checked_rows,
    (SELECT count(*) FROM (SELECT k FROM unnest(held) AS t (k) GROUP BY k HAVING count(*) > 1))
        AS repeated_keys,
    coalesce(len(held) - len(list_distinct(held)), 0) AS surplus_rows,
    CASE WHEN surplus_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM keyed

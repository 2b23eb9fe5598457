WITH followed (etl_batch_id, dimension, named, found, agrees) AS (
    SELECT etl_batch_id, 'geography', f.geography_key, m.geography_key,
        lower(f.incident_county) IS NOT DISTINCT FROM lower(m.incident_county)
    FROM incident_facts f LEFT JOIN dim_geography m USING (geography_key)
    UNION ALL
    SELECT etl_batch_id, 'complaint', f.complaint_key, m.complaint_key,
        lower(f.chief_complaint_dispatch) IS NOT DISTINCT FROM lower(m.chief_complaint_dispatch)
    FROM incident_facts f LEFT JOIN dim_complaint m USING (complaint_key)
    UNION ALL
    SELECT etl_batch_id, 'provider', f.provider_key, m.provider_key,
        lower(f.provider_type_structure) IS NOT DISTINCT FROM lower(m.provider_type_structure)
        AND lower(f.provider_type_service) IS NOT DISTINCT FROM lower(m.provider_type_service)
        AND lower(f.provider_type_service_level)
            IS NOT DISTINCT FROM lower(m.provider_type_service_level)
    FROM incident_facts f LEFT JOIN dim_provider m USING (provider_key)
)
SELECT etl_batch_id, dimension, count(*) AS facts,
    count(*) - count(named) AS null_keys,
    count(named) - count(found) AS orphan_keys,
    count(found) FILTER (NOT agrees) AS wrong_keys,
    count(found) FILTER (agrees) AS good_keys
FROM followed
GROUP BY etl_batch_id, dimension

WITH uses AS (
    SELECT 'geography' AS dimension, geography_key AS member_key, d.incident_county AS member_name,
        incident_dt, etl_batch_id
    FROM dim_geography d LEFT JOIN incident_facts USING (geography_key)
    UNION ALL
    SELECT 'complaint', complaint_key, d.chief_complaint_dispatch, incident_dt, etl_batch_id
    FROM dim_complaint d LEFT JOIN incident_facts USING (complaint_key)
    UNION ALL
    SELECT 'provider', provider_key,
        concat_ws(
            ' / ', d.provider_type_structure, d.provider_type_service, d.provider_type_service_level
        ),
        incident_dt, etl_batch_id
    FROM dim_provider d LEFT JOIN incident_facts USING (provider_key)
)
SELECT dimension, member_key, member_name, count(etl_batch_id) AS facts,
    min(incident_dt) AS first_incident_dt, max(incident_dt) AS last_incident_dt,
    max(etl_batch_id) AS last_batch_id
FROM uses
GROUP BY ALL

-- Staged rows and facts with the least key of the stored members that match them.
SELECT r.*,
    (
        SELECT min(m.geography_key) FROM dim_geography m
        WHERE lower(m.incident_county) = lower(r.incident_county)
    ) AS found_geography,
    (
        SELECT min(m.complaint_key) FROM dim_complaint m
        WHERE lower(m.chief_complaint_dispatch) = lower(r.chief_complaint_dispatch)
    ) AS found_complaint,
    (
        SELECT min(m.provider_key) FROM dim_provider m
        WHERE is_current
            AND lower(m.provider_type_structure) = lower(r.provider_type_structure)
            AND lower(m.provider_type_service) = lower(r.provider_type_service)
            AND lower(m.provider_type_service_level) = lower(r.provider_type_service_level)
    ) AS found_provider
FROM (SELECT * FROM staged_runs UNION ALL BY NAME SELECT * FROM incident_facts) r

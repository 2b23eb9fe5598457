-- The stored facts without their keys. Every value that can match a member has brought one.
SELECT * EXCLUDE etl_loaded_at,
    lower(incident_county) AS member_county,
    lower(chief_complaint_dispatch) AS member_complaint,
    CASE WHEN provider_type_structure IS NOT NULL AND provider_type_service IS NOT NULL
        THEN lower(provider_type_service_level)
    END AS member_level
FROM staged_runs
WHERE incident_dt IS NOT NULL AND incident_county IS NOT NULL
    AND least(provider_to_scene_mins, provider_to_destination_mins, 0) = 0

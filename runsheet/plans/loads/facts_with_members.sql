-- The facts made from gold_rows, with a value of each member in place of the surrogate keys.
-- uses: merged_geography, merged_complaints, merged_providers
SELECT r.* EXCLUDE (load_date, onto_stored),
    (
        SELECT first(m.incident_county ORDER BY stored_key) FROM merged_geography m
        WHERE lower(m.incident_county) = lower(r.incident_county)
    ) AS member_county,
    (
        SELECT first(m.chief_complaint_anatomic_loc ORDER BY stored_key) FROM merged_complaints m
        WHERE lower(m.chief_complaint_dispatch) = lower(r.chief_complaint_dispatch)
    ) AS member_location,
    (
        SELECT first(effective_from ORDER BY stored_key) FROM merged_providers m
        WHERE is_current
            AND lower(m.provider_type_structure) = lower(r.provider_type_structure)
            AND lower(m.provider_type_service) = lower(r.provider_type_service)
            AND lower(m.provider_type_service_level) = lower(r.provider_type_service_level)
    ) AS member_since
FROM gold_rows r

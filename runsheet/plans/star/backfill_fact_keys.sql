-- uses: looked_up_rows
SELECT incident_key,
    coalesce(r.geography_key, found_geography) AS geography_key,
    coalesce(r.complaint_key, found_complaint) AS complaint_key,
    coalesce(r.provider_key, found_provider) AS provider_key,
    CAST(r.geography_key IS NULL AND found_geography IS NOT NULL AS INTEGER)
        + CAST(r.complaint_key IS NULL AND found_complaint IS NOT NULL AS INTEGER)
        + CAST(r.provider_key IS NULL AND found_provider IS NOT NULL AS INTEGER) AS keys_filled
FROM looked_up_rows r
WHERE incident_key IS NOT NULL AND keys_filled > 0

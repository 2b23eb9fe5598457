-- The added facts, without their own keys.
-- uses: looked_up_rows
SELECT COLUMNS(lambda name: name NOT SIMILAR TO '.*_key|found_.*|agency_id|etl_loaded_at'),
    found_geography AS geography_key, found_complaint AS complaint_key,
    found_provider AS provider_key
FROM looked_up_rows
WHERE incident_key IS NULL AND etl_batch_id NOT IN (
    SELECT s.etl_batch_id FROM staged_runs s
    WHERE s.provider_to_scene_mins < 0 OR s.provider_to_destination_mins < 0
)

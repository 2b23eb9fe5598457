-- The feed rows that break no rule, typed.
-- uses: cleaned_rows
SELECT * EXCLUDE (row_id, reject_reason) REPLACE (
    CAST(incident_dt AS DATE) AS incident_dt,
    CAST(provider_to_scene_mins AS SMALLINT) AS provider_to_scene_mins,
    CAST(provider_to_destination_mins AS SMALLINT) AS provider_to_destination_mins,
    CAST(unit_notified_by_dispatch_dt AS DATE) AS unit_notified_by_dispatch_dt,
    CAST(unit_arrived_on_scene_dt AS DATE) AS unit_arrived_on_scene_dt,
    CAST(unit_arrived_to_patient_dt AS DATE) AS unit_arrived_to_patient_dt,
    CAST(unit_left_scene_dt AS DATE) AS unit_left_scene_dt,
    CAST(patient_arrived_destination_dt AS DATE) AS patient_arrived_destination_dt
)
FROM cleaned_rows
WHERE reject_reason IS NULL

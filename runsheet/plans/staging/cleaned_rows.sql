-- Every feed row with its fields as text. A reject keeps its dates and minutes as delivered.
-- uses: feed_values, broken_rules
PIVOT (
    SELECT v.row_id, v.etl_batch_id, reject_reason, column_name,
        CASE WHEN is_text OR reject_reason IS NULL THEN clean_value ELSE nullif(raw_value, '') END
            AS kept
    FROM feed_values v LEFT JOIN broken_rules r ON r.row_id = v.row_id AND r.is_first
)
ON column_name IN (
    'incident_dt', 'incident_county', 'chief_complaint_dispatch', 'chief_complaint_anatomic_loc',
    'primary_symptom', 'provider_impression_primary', 'disposition_ed', 'disposition_hospital',
    'injury_flg', 'naloxone_given_flg', 'medication_given_other_flg', 'destination_type',
    'provider_type_structure', 'provider_type_service', 'provider_type_service_level',
    'provider_to_scene_mins', 'provider_to_destination_mins', 'unit_notified_by_dispatch_dt',
    'unit_arrived_on_scene_dt', 'unit_arrived_to_patient_dt', 'unit_left_scene_dt',
    'patient_arrived_destination_dt'
)
USING max(kept)
GROUP BY row_id, etl_batch_id, reject_reason

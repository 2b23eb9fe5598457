-- uses: feed_values, broken_rules, received_batches, batch_provenance
WITH repaired_values AS (
    SELECT row_id, column_name, coalesce(clean_value, CASE
        WHEN outcome = 'unparseable' AND text SIMILAR TO '\d\d\.\d\d\.\d{4}'
            AND text NOT LIKE '%0000'
            THEN CAST(CAST(try_strptime(text, '%d.%m.%Y') AS DATE) AS VARCHAR)
    END) AS repaired, etl_batch_id
    FROM feed_values
),
repaired_rows AS (
    SELECT v.etl_batch_id, reject_reason, map(list(column_name), list(repaired)) AS field
    FROM repaired_values v JOIN broken_rules r ON r.row_id = v.row_id AND r.is_first
    GROUP BY v.row_id, v.etl_batch_id, reject_reason
),
typed AS (
    SELECT etl_batch_id,
        concat('rejects_', coalesce(CAST(source_year AS VARCHAR), 'unknown'),
            strftime(started_at, '_%Y%m%d_%H%M%S.csv')) AS reject_file,
        reject_reason,
        CAST(field['incident_dt'] AS DATE) AS incident_dt,
        field['incident_county'] AS incident_county,
        field['chief_complaint_dispatch'] AS chief_complaint_dispatch,
        field['chief_complaint_anatomic_loc'] AS chief_complaint_anatomic_loc,
        field['primary_symptom'] AS primary_symptom,
        field['provider_impression_primary'] AS provider_impression_primary,
        field['disposition_ed'] AS disposition_ed,
        field['disposition_hospital'] AS disposition_hospital,
        field['injury_flg'] AS injury_flg,
        field['naloxone_given_flg'] AS naloxone_given_flg,
        field['medication_given_other_flg'] AS medication_given_other_flg,
        field['destination_type'] AS destination_type,
        field['provider_type_structure'] AS provider_type_structure,
        field['provider_type_service'] AS provider_type_service,
        field['provider_type_service_level'] AS provider_type_service_level,
        CAST(field['provider_to_scene_mins'] AS SMALLINT) AS provider_to_scene_mins,
        CAST(field['provider_to_destination_mins'] AS SMALLINT) AS provider_to_destination_mins,
        CAST(field['unit_notified_by_dispatch_dt'] AS DATE) AS unit_notified_by_dispatch_dt,
        CAST(field['unit_arrived_on_scene_dt'] AS DATE) AS unit_arrived_on_scene_dt,
        CAST(field['unit_arrived_to_patient_dt'] AS DATE) AS unit_arrived_to_patient_dt,
        CAST(field['unit_left_scene_dt'] AS DATE) AS unit_left_scene_dt,
        CAST(field['patient_arrived_destination_dt'] AS DATE) AS patient_arrived_destination_dt,
        CAST(started_at AS DATE) AS today,
        incident_dt IS NOT NULL AND incident_county IS NOT NULL AS saved
    FROM repaired_rows
    JOIN received_batches USING (etl_batch_id)
    JOIN batch_provenance USING (etl_batch_id)
    WHERE staged
)
SELECT * EXCLUDE (today, saved), CASE
    WHEN NOT saved THEN 'rejected'
    WHEN bool_or(saved AND (incident_dt > today OR injury_flg NOT IN ('YES', 'NO', 'UNKNOWN')))
        OVER (PARTITION BY etl_batch_id) THEN 'held'
    ELSE 'loaded'
END AS outcome
FROM typed

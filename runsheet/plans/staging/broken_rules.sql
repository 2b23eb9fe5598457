-- One row per feed row and rule that it breaks; the first of a row's rules decides its reject.
-- uses: feed_values
SELECT row_id, etl_batch_id,
    CASE outcome
        WHEN 'unparseable' THEN 'Unparseable date in column: ' || column_name
        WHEN 'negative' THEN 'Negative value in column: ' || column_name
        WHEN 'overflow' THEN 'Value exceeds SMALLINT range (>32767) in column: ' || column_name
            || ' — likely a unit error (seconds stored as minutes)'
        WHEN 'missing' THEN 'Null in required column: ' || column_name
        WHEN 'fraction' THEN 'Non-integer value in column: ' || column_name
    END AS reject_reason,
    1 = row_number() OVER (
        PARTITION BY row_id
        ORDER BY
            CASE outcome
                WHEN 'unparseable' THEN 1 WHEN 'missing' THEN 3 WHEN 'fraction' THEN 4 ELSE 2
            END,
            list_position([
                'incident_dt', 'incident_county', 'provider_to_scene_mins',
                'provider_to_destination_mins', 'unit_notified_by_dispatch_dt',
                'unit_arrived_on_scene_dt', 'unit_arrived_to_patient_dt', 'unit_left_scene_dt',
                'patient_arrived_destination_dt'
            ], column_name)
    ) AS is_first
FROM feed_values
WHERE outcome NOT IN ('ok', 'missing')
    OR outcome = 'missing' AND column_name IN ('incident_dt', 'incident_county')

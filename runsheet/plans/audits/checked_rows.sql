-- Every staged row with one boolean per row check of the gate.
SELECT s.*, phase,
    incident_dt IS NULL AS null_incident_dt,
    incident_county IS NULL AS null_incident_cnty,
    provider_to_scene_mins < 0 AS neg_scene_mins,
    provider_to_destination_mins < 0 AS neg_dest_mins,
    incident_dt > CAST(started_at AS DATE) AS future_incident_dt,
    injury_flg NOT IN ('YES', 'NO', 'UNKNOWN') AS invalid_injury_flg,
    chief_complaint_dispatch IS NULL AS null_complaint_dispatch
FROM staged_runs s LEFT JOIN load_batches USING (etl_batch_id)

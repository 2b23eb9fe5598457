-- The features by which agencies are sorted into peer groups.
SELECT agency_id, count(*) AS timed, quantile_disc(provider_to_scene_mins, 0.5) AS median_mins,
    count(patient_arrived_destination_dt) / count(*) AS transport_share,
    count(*) FILTER (upper(medication_given_other_flg) IN ('YES', 'Y')) / count(*)
        AS medication_share
FROM incident_facts
WHERE agency_id IS NOT NULL AND provider_to_scene_mins IS NOT NULL
GROUP BY agency_id
HAVING count(*) >= 20

-- uses: gate_counts
SELECT *, CASE
    WHEN null_incident_dt + null_incident_cnty + neg_scene_mins + neg_dest_mins
        + future_incident_dt + invalid_injury_flg > 0 THEN 'FAIL'
    WHEN null_complaint_dispatch > 0 THEN 'WARN'
    ELSE 'PASS'
END AS status
FROM gate_counts

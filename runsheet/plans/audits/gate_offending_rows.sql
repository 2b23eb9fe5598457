-- uses: checked_rows
SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'etl_loaded_at|phase|(null|neg|future|invalid)_.*'),
    concat_ws(',',
        CASE WHEN null_incident_dt THEN 'null_incident_dt' END,
        CASE WHEN null_incident_cnty THEN 'null_incident_cnty' END,
        CASE WHEN neg_scene_mins THEN 'neg_scene_mins' END,
        CASE WHEN neg_dest_mins THEN 'neg_dest_mins' END,
        CASE WHEN future_incident_dt THEN 'future_incident_dt' END,
        CASE WHEN invalid_injury_flg THEN 'invalid_injury_flg' END
    ) AS failed_checks
FROM checked_rows
WHERE phase = 'staged' AND failed_checks <> ''

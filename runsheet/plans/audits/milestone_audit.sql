WITH steps AS (
    SELECT etl_batch_id, incident_key, unnest(range(6)) AS step,
        unnest([
            'incident_dt', 'unit_notified_by_dispatch_dt', 'unit_arrived_on_scene_dt',
            'unit_arrived_to_patient_dt', 'unit_left_scene_dt', 'patient_arrived_destination_dt'
        ]) AS milestone,
        unnest(list_value(*COLUMNS('_dt$'))) AS day
    FROM incident_facts
),
gaps AS (
    SELECT *, day - lag(day IGNORE NULLS) OVER (PARTITION BY incident_key ORDER BY step) AS days
    FROM steps
)
SELECT etl_batch_id, milestone, count(*) AS facts, count(day) AS filled,
    count(*) FILTER (days < 0) AS backwards, count(*) FILTER (days > 1) AS delayed
FROM gaps
WHERE step > 0
GROUP BY ALL

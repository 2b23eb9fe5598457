WITH runs AS (
    SELECT incident_key, etl_batch_id,
        row(*COLUMNS(lambda name: name NOT SIMILAR TO '.*_key|agency_id|etl_.*')) AS run
    FROM incident_facts
),
newest AS (SELECT *, max(etl_batch_id) OVER (PARTITION BY run) AS kept_batch_id FROM runs)
SELECT incident_key, etl_batch_id, kept_batch_id,
    count(*) FILTER (etl_batch_id = kept_batch_id) OVER (PARTITION BY run) AS kept_copies
FROM newest
QUALIFY etl_batch_id < kept_batch_id

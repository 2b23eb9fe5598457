-- The geography dimension after merging gold_rows, without the new members' keys.
WITH stored AS (
    SELECT * FROM dim_geography WHERE NOT EXISTS (SELECT * FROM gold_rows WHERE NOT onto_stored)
),
first_rows AS (
    SELECT * FROM gold_rows
    WHERE incident_county IS NOT NULL
        AND lower(incident_county) NOT IN (SELECT lower(s.incident_county) FROM stored s)
    QUALIFY etl_batch_id = min(etl_batch_id) OVER (PARTITION BY lower(incident_county))
)
SELECT incident_county, geography_key AS stored_key, NULL AS added_by_batch FROM stored
UNION ALL
SELECT min(incident_county), NULL, etl_batch_id
FROM first_rows
GROUP BY etl_batch_id, lower(incident_county)

-- The provider dimension after merging gold_rows, without the new members' keys.
WITH stored AS (
    SELECT * FROM dim_provider WHERE NOT EXISTS (SELECT * FROM gold_rows WHERE NOT onto_stored)
),
offered AS (
    SELECT etl_batch_id, load_date, provider_type_structure AS structure,
        provider_type_service AS service,
        coalesce(provider_type_service_level, 'NOT RECORDED') AS level
    FROM gold_rows
),
first_rows AS (
    SELECT * FROM offered
    WHERE NOT EXISTS (
        SELECT * FROM stored
        WHERE is_current
            AND lower(provider_type_structure) IS NOT DISTINCT FROM lower(structure)
            AND lower(provider_type_service) IS NOT DISTINCT FROM lower(service)
            AND lower(provider_type_service_level) = lower(level)
    )
    QUALIFY etl_batch_id
        = min(etl_batch_id) OVER (PARTITION BY lower(structure), lower(service), lower(level))
)
SELECT * EXCLUDE provider_key, provider_key AS stored_key, NULL AS added_by_batch FROM stored
UNION ALL
SELECT min(structure), min(service), min(level), load_date, NULL, TRUE, NULL, etl_batch_id
FROM first_rows
GROUP BY etl_batch_id, load_date, lower(structure), lower(service), lower(level)

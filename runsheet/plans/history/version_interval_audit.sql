WITH ordered AS (
    SELECT *, lead(effective_from)
            OVER (PARTITION BY agency_id ORDER BY effective_from, version_key) AS next_from,
        CAST(abs(effective_to - next_from) AS INTEGER) AS days_off
    FROM agency_versions
)
SELECT version_key, 'gap' AS problem, agency_id, days_off
FROM ordered WHERE effective_to < next_from
UNION ALL
SELECT version_key, 'overlap', agency_id, days_off FROM ordered
WHERE next_from IS NOT NULL AND (effective_to IS NULL OR effective_to > next_from)
UNION ALL
SELECT version_key, 'empty', agency_id, NULL FROM ordered WHERE effective_to <= effective_from
UNION ALL
SELECT version_key, 'flag', agency_id, NULL
FROM ordered WHERE is_current = (effective_to IS NOT NULL)

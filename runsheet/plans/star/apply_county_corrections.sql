-- uses: resolve_county_renames
WITH corrected AS (
    SELECT n.incident_county, coalesce(final_county, n.incident_county) AS name
    FROM (
        SELECT incident_county FROM dim_geography UNION SELECT incident_county FROM incident_facts
    ) n
    LEFT JOIN resolve_county_renames ON old_county = upper(regexp_replace(
        n.incident_county, '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'))
),
folded AS (
    SELECT geography_key, first(geography_key)
        OVER (PARTITION BY name ORDER BY name = incident_county DESC, geography_key) AS survivor
    FROM dim_geography JOIN corrected USING (incident_county)
)
SELECT incident_key, f.incident_county AS old_county, f.geography_key AS old_key,
    name AS incident_county, coalesce(survivor, f.geography_key) AS geography_key
FROM incident_facts f
LEFT JOIN corrected USING (incident_county)
LEFT JOIN folded USING (geography_key)
WHERE name <> f.incident_county OR survivor <> f.geography_key

-- uses: calendar_days
SELECT
    CAST(grouping(year, g.incident_county, c.chief_complaint_anatomic_loc,
        p.provider_type_service_level) AS INTEGER) AS total_mask,
    year, g.incident_county, c.chief_complaint_anatomic_loc, p.provider_type_service_level,
    count(*) AS incidents, avg(provider_to_scene_mins) AS mean_scene_mins
FROM incident_facts
LEFT JOIN calendar_days ON incident_dt = full_date
LEFT JOIN dim_geography g USING (geography_key)
LEFT JOIN dim_complaint c USING (complaint_key)
LEFT JOIN dim_provider p USING (provider_key)
GROUP BY
    CUBE (year, g.incident_county, c.chief_complaint_anatomic_loc, p.provider_type_service_level)
HAVING count(*) > 0

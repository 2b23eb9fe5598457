-- uses: dated_notices
WITH marked AS (
    SELECT *, change_date = max(change_date) OVER (PARTITION BY agency_id) AS is_latest
    FROM dated_notices
),
agencies AS (
    SELECT agency_id, max(change_date) AS change_date, min(level) FILTER (is_latest) AS least_level,
        count(DISTINCT lower(level)) FILTER (is_latest) > 1 AS in_conflict,
        count(DISTINCT change_id) AS notices
    FROM marked
    GROUP BY agency_id
)
SELECT agency_id, change_date, CASE WHEN NOT in_conflict THEN least_level END AS current_level,
    in_conflict, notices
FROM agencies

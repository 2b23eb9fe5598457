-- The level of each agency and date on which all notices agree.
-- uses: dated_notices
SELECT agency_id, change_date, min(level) AS level
FROM dated_notices n
GROUP BY agency_id, change_date
HAVING count(DISTINCT lower(n.level)) = 1

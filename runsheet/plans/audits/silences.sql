-- The stretches between the active_days of each agency that are too long for chance.
WITH days AS (SELECT incident_dt, count(*) AS agencies FROM active_days GROUP BY ALL),
clock AS (
    SELECT incident_dt,
        least(agencies / (SELECT sum(agencies * agencies) / sum(agencies) FROM days), 1) AS length
    FROM days
),
followed AS (
    SELECT *, lead(incident_dt) OVER (PARTITION BY agency_id ORDER BY incident_dt) AS next_dt
    FROM active_days
),
stretches AS (
    SELECT f.*, round(coalesce(sum(length), 0), 6) AS quiet
    FROM followed f LEFT JOIN clock c
        ON c.incident_dt > f.incident_dt AND c.incident_dt < coalesce(next_dt, DATE 'infinity')
    GROUP BY f.agency_id, f.incident_dt, next_dt
),
measured AS (
    SELECT *, count(*) OVER agency AS active, active + sum(quiet) OVER agency AS observed
    FROM stretches
    WINDOW agency AS (PARTITION BY agency_id)
)
SELECT * FROM (
    SELECT agency_id, incident_dt + 1 AS first_silent_day,
        coalesce(next_dt - 1, last_day) AS last_silent_day,
        CAST(last_silent_day - incident_dt AS INTEGER) AS silent_days,
        quiet * active / (observed - quiet) AS expected_active_days,
        tested * least(pow(1 - quiet / observed, active - 1), pow(1 - active / observed, quiet))
            AS chance,
        next_dt IS NULL AS still_silent
    FROM measured, (SELECT max(incident_dt) AS last_day, count(*) AS tested FROM active_days)
)
WHERE chance < 0.05

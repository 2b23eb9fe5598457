-- uses: calendar_days
SELECT incident_key, incident_dt, date_key, year, quarter, month_name, day_name, week_of_year,
    is_weekend, last_day_of_month
FROM incident_facts LEFT JOIN calendar_days ON incident_dt = full_date

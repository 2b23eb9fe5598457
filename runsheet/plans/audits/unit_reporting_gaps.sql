-- uses: days_with_unit_runs as active_days, silences
SELECT * FROM silences

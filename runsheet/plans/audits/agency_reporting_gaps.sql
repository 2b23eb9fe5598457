-- uses: days_with_facts as active_days, silences
SELECT * FROM silences

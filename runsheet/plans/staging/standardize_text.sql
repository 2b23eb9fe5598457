-- uses: cleaned_rows
SELECT COLUMNS(lambda name: name NOT SIMILAR TO 'row_id|reject_reason|.*_dt|.*_mins')
FROM cleaned_rows

-- uses: cleaned_rows
SELECT * EXCLUDE (row_id, reject_reason), reject_reason
FROM cleaned_rows
WHERE reject_reason IS NOT NULL

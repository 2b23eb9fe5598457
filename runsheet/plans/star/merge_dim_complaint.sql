-- uses: dated_staged_rows as gold_rows, merged_complaints
SELECT * FROM merged_complaints

-- uses: dated_staged_rows as gold_rows, merged_geography
SELECT * FROM merged_geography
